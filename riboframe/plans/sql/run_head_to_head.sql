-- Every two runs of one condition on the transcripts both predicted.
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
e as (select run_id, condition, Name, avg((y - q) ^ 2) as err from p group by all),
d as (
  select a.run_id as run_a, b.run_id as run_b, a.condition, a.err as ea, b.err as eb, a.err - b.err as diff
  from e a join e b on a.condition = b.condition and a.Name = b.Name and a.run_id < b.run_id
)
select run_a, run_b, condition, count(*) as shared, sqrt(avg(ea)) as rmse_a, sqrt(avg(eb)) as rmse_b,
  count(*) filter (diff < 0) as a_better, count(*) filter (diff > 0) as b_better, avg(diff) as mean_diff,
  case when min(diff) < max(diff) then avg(diff) / (stddev_samp(diff) / sqrt(count(*))) end as t_stat
from d group by run_a, run_b, condition
