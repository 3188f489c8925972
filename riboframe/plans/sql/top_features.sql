-- Ten features of each run with the largest absolute importance.
with imp as (
  select run_id, feature, count(*) as folds, avg(coef * feature_std) as importance
  from run_coefficients group by run_id, feature
),
ci as (
  select imp.*, count(*) filter (where importance <> 0) over (partition by run_id) as run_nonzero from imp
),
r as (
  select run_id, feature, importance,
         row_number() over (partition by run_id order by abs(importance) desc, feature collate "C" asc) as rank
  from ci
)
select run_id, rank, feature, importance,
       case when importance > 0 then 'positive' else 'negative' end as direction
from r where rank <= 10
