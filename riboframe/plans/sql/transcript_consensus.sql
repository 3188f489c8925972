-- What all runs together predict per transcript and condition.
with latest as (
  select * from model_predictions
  qualify row_number() over (partition by run_id, Name, repeat_no, fold
                             order by scored_at desc, pred_id desc) = 1
),
r as (
  select distinct run_id, left(target_col, 5) as condition, case when target_col like '%\_TE\_diff' escape '\' then -1.0 else 1.0 end as sign
  from model_runs where left(target_col, 5) in ('eIF3d', 'eIF4e')
),
p as (
  select run_id, Name, condition, sign * y_true_test as y, sign * y_pred_test as q
  from latest join r using (run_id) where isfinite(y_true_test) and isfinite(y_pred_test)
),
m as (select Name, condition, run_id, avg(y) as y, avg(q) as q from p group by all)
select Name, condition, count(*) as runs, avg(y) as observed, avg(q) as predicted, stddev_samp(q) as spread,
  avg(y) - avg(q) as residual, count(*) filter ((y > 0 and q > 0) or (y < 0 and q < 0)) as right_sign
from m group by Name, condition
