-- Chosen penalties of the linear runs across their fold fits.
with f as (
  select f.*, r.n_features from fold_fits f join model_runs r using (run_id)
  where r.model_name in ('ridge', 'elasticnet') and f.alpha is not null and not isnan(f.alpha)
),
a as (
  select run_id, count(*) as fits, avg(alpha) as mean_alpha, min(alpha) as min_alpha, max(alpha) as max_alpha,
         avg(l1_ratio) as mean_l1_ratio, stddev_samp(l1_ratio) as sd_l1_ratio,
         avg(n_nonzero) as mean_nonzero, stddev_samp(n_nonzero) as sd_nonzero, any_value(n_features) as n_features
  from f group by run_id
)
select run_id, fits, mean_alpha, min_alpha, max_alpha,
       case when min_alpha > 0 then log10(max_alpha / min_alpha) end as log10_range,
       mean_l1_ratio, sd_l1_ratio, 100 * mean_l1_ratio as l1_pct, 100 - 100 * mean_l1_ratio as l2_pct,
       mean_nonzero, sd_nonzero,
       case when n_features > 0 then 100 * mean_nonzero / n_features end as retained_pct
from a
