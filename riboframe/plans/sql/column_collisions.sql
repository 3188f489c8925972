-- Non-key column names that already appeared in an earlier table, tables in audit order.
with tables(table_name, table_order) as (values
    ('te_transcripts', 1), ('model_predictions', 2), ('model_runs', 3), ('fold_fits', 4),
    ('run_coefficients', 5), ('search_trials', 6), ('tree_splits', 7)
),
cols as (
  select c.column_name, c.table_name, t.table_order, c.ordinal_position
  from information_schema.columns c join tables t using (table_name)
  where c.column_name not in ('Name', 'run_id')
),
ranked as (
  select *, first_value(table_name) over (partition by column_name order by table_order, ordinal_position) as first_table,
         row_number() over (partition by column_name order by table_order, ordinal_position) as seen
  from cols
)
select column_name, table_name, first_table from ranked where seen > 1
