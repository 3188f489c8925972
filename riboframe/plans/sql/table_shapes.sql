-- Row and column counts of every project table and whether row counts agree.
with tables(table_name, table_order) as (values
    ('te_transcripts', 1), ('model_predictions', 2), ('model_runs', 3), ('fold_fits', 4),
    ('run_coefficients', 5), ('search_trials', 6), ('tree_splits', 7)
),
counts as (
  select 'te_transcripts' as table_name, count(*) as rows from te_transcripts
  union all select 'model_predictions', count(*) from model_predictions
  union all select 'model_runs', count(*) from model_runs
  union all select 'fold_fits', count(*) from fold_fits
  union all select 'run_coefficients', count(*) from run_coefficients
  union all select 'search_trials', count(*) from search_trials
  union all select 'tree_splits', count(*) from tree_splits
),
shape as (
  select table_name, count(*)::integer as columns, string_agg(column_name, ',' order by ordinal_position) as column_names
  from information_schema.columns join tables using (table_name) group by table_name
)
select t.table_name, c.rows, s.columns, s.column_names, (select min(rows) = max(rows) from counts) as same_rows
from tables t join counts c using (table_name) join shape s using (table_name)
