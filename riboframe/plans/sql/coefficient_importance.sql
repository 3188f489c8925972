-- Fold mean of coefficient times feature sd per run and feature.
with imp as (
  select run_id, feature, count(*) as folds, avg(coef * feature_std) as importance
  from run_coefficients group by run_id, feature
),
ci as (
  select imp.*, count(*) filter (where importance <> 0) over (partition by run_id) as run_nonzero from imp
)
select run_id, feature, folds, importance, run_nonzero from ci
