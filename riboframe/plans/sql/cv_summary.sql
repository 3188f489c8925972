-- Mean and sample sd across folds of R^2, Pearson and RMSE per cross-validated run.
with latest as (
  select * from model_predictions
  qualify row_number() over (partition by run_id, Name, repeat_no, fold
                             order by scored_at desc, pred_id desc) = 1
),
p as (
  select * from latest
  where isfinite(y_true_test) and isfinite(y_pred_test)
),
fm as (
  select run_id, repeat_no, fold, count(*) as n,
    case when var_pop(y_true_test) * count(*) = 0
         then case when sum((y_true_test - y_pred_test) ^ 2) = 0 then 1.0 else 0.0 end
         else 1 - sum((y_true_test - y_pred_test) ^ 2) / (var_pop(y_true_test) * count(*)) end as r2,
    sqrt(avg((y_true_test - y_pred_test) ^ 2)) as rmse,
    avg(abs(y_true_test - y_pred_test)) as mae,
    case when count(*) >= 2 and var_pop(y_true_test) > 0 and var_pop(y_pred_test) > 0
         then corr(y_true_test, y_pred_test) end as pearson
  from p where run_id in (select run_id from model_runs where split = 'cv5')
  group by run_id, repeat_no, fold
)
select run_id, count(*) as groups, avg(r2) as mean_r2, stddev_samp(r2) as sd_r2,
       avg(pearson) as mean_pearson, stddev_samp(pearson) as sd_pearson,
       avg(rmse) as mean_rmse, stddev_samp(rmse) as sd_rmse
from fm group by run_id
