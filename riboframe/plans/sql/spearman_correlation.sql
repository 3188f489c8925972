-- Spearman correlation per run, repeat and fold (average ranks for ties).
with latest as (
  select * from model_predictions
  qualify row_number() over (partition by run_id, Name, repeat_no, fold
                             order by scored_at desc, pred_id desc) = 1
),
p as (
  select * from latest
  where isfinite(y_true_test) and isfinite(y_pred_test)
),
ranked as (
  select *,
    rank() over (partition by run_id, repeat_no, fold order by y_true_test) + (count(*) over (partition by run_id, repeat_no, fold, y_true_test) - 1) / 2.0 as rt,
    rank() over (partition by run_id, repeat_no, fold order by y_pred_test) + (count(*) over (partition by run_id, repeat_no, fold, y_pred_test) - 1) / 2.0 as rp
  from p
)
select run_id, repeat_no, fold, count(*) as n, case when count(*) >= 2 and var_pop(rt) > 0 and var_pop(rp) > 0 then corr(rt, rp) end as spearman
from ranked group by run_id, repeat_no, fold
