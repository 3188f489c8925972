-- One prediction per (run, Name, repeat, fold): latest write wins.
with latest as (
  select * from model_predictions
  qualify row_number() over (partition by run_id, Name, repeat_no, fold
                             order by scored_at desc, pred_id desc) = 1
)
select pred_id, run_id, Name, repeat_no, fold, y_true_test, y_pred_test, scored_at from latest
