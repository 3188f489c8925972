-- Split count and total gain per tree run and feature, ranked within the run.
with t as (select run_id, feature, count(*) as splits, sum(gain) as total_gain from tree_splits group by run_id, feature)
select run_id, feature, splits, total_gain,
       row_number() over (partition by run_id order by splits desc, total_gain desc, feature collate "C" asc) as rank
from t
