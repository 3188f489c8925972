-- Explained response of each run, out of what replicate noise leaves to explain.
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
v as (
  select * from te_replicates
  qualify row_number() over (partition by Name, condition, state, replicate order by measured_at desc, measure_id desc) = 1
),
s as (
  select Name, condition, state, var_samp(log_te) / count(*) as part from v where isfinite(log_te)
  group by all having count(*) >= 2
),
noise as (
  select c.Name, c.condition, c.part + d.part as noise
  from s c join s d on c.Name = d.Name and c.condition = d.condition and c.state = 'control' and d.state = 'depletion'
),
m as (
  select run_id, condition, count(*) as n,
    case when min(y) = max(y) then case when sum((y - q) ^ 2) = 0 then 1.0 else 0.0 end
         else 1 - sum((y - q) ^ 2) / (var_pop(y) * count(*)) end as r2,
    case when min(y) = max(y) then 0.0 else var_pop(y) end as truth_var, avg(noise) as mean_noise
  from p join noise using (Name, condition) group by run_id, condition
)
select *, case when truth_var > 0 then 1 - mean_noise / truth_var end as ceiling,
  case when truth_var > 0 and mean_noise < truth_var then r2 / (1 - mean_noise / truth_var) end as captured
from m
