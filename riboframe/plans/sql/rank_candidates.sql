-- Search candidates per run with score statistics and their rank.
with rc as (
  select run_id, candidate, min(params) as params, count(*) as splits,
         case when count(*) filter (where test_r2 is null or isnan(test_r2)) = 0 then avg(test_r2) end as mean_test_r2,
         case when count(*) filter (where test_r2 is null or isnan(test_r2)) = 0 then stddev_pop(test_r2) end as std_test_r2,
         avg(train_r2) as mean_train_r2, stddev_pop(train_r2) as std_train_r2, avg(fit_seconds) as mean_fit_seconds
  from search_trials group by run_id, candidate
),
ranked as (
  select *, rank() over (partition by run_id order by mean_test_r2 desc nulls last) as rank_test_score from rc
)
select * from ranked
