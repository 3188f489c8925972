-- Fit-time totals per run, rounded half-even on the exact decimal sums.
with f as (
  select run_id, count(*) as fits, sum(fit_seconds::decimal(30, 9)) as total, max(fit_seconds) as max_fold_time_s
  from fold_fits group by run_id
)
select f.run_id, r.model_name, r.feature_subset, fits,
       round_even(total, 2)::double as total_time_s,
       round_even((total / fits)::decimal(38, 12), 3)::double as mean_fold_time_s,
       max_fold_time_s
from f left join model_runs r using (run_id)
