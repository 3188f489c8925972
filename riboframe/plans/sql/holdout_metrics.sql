-- Test-set metrics of the hold-out runs over all their predictions.
with latest as (
  select * from model_predictions
  qualify row_number() over (partition by run_id, Name, repeat_no, fold
                             order by scored_at desc, pred_id desc) = 1
),
p as (
  select * from latest
  where run_id in (select run_id from model_runs where split = 'holdout20') and isfinite(y_true_test) and isfinite(y_pred_test)
),
ranked as (
  select *,
    rank() over (partition by run_id order by y_true_test) + (count(*) over (partition by run_id, y_true_test) - 1) / 2.0 as rt,
    rank() over (partition by run_id order by y_pred_test) + (count(*) over (partition by run_id, y_pred_test) - 1) / 2.0 as rp
  from p
),
m as (select run_id, count(*) as n,
    case when var_pop(y_true_test) * count(*) = 0
         then case when sum((y_true_test - y_pred_test) ^ 2) = 0 then 1.0 else 0.0 end
         else 1 - sum((y_true_test - y_pred_test) ^ 2) / (var_pop(y_true_test) * count(*)) end as r2,
    sqrt(avg((y_true_test - y_pred_test) ^ 2)) as rmse,
    avg(abs(y_true_test - y_pred_test)) as mae,
    case when count(*) >= 2 and var_pop(y_true_test) > 0 and var_pop(y_pred_test) > 0
         then corr(y_true_test, y_pred_test) end as pearson from p group by run_id),
s as (select run_id, case when count(*) >= 2 and var_pop(rt) > 0 and var_pop(rp) > 0 then corr(rt, rp) end as spearman from ranked group by run_id)
select m.run_id, n as n_test, r2, rmse, mae, pearson, spearman from m left join s using (run_id)
