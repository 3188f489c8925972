-- Infinite values per log TE column and the exact median of its finite values.
select * from (
  select 'eIF3d_control_logTE' as column_name, count(*) filter (where isinf(eIF3d_control_logTE)) as infinities, median(eIF3d_control_logTE) filter (where isfinite(eIF3d_control_logTE)) as finite_median from te_transcripts
union all
  select 'eIF3d_depletion_logTE' as column_name, count(*) filter (where isinf(eIF3d_depletion_logTE)) as infinities, median(eIF3d_depletion_logTE) filter (where isfinite(eIF3d_depletion_logTE)) as finite_median from te_transcripts
union all
  select 'eIF4e_control_logTE' as column_name, count(*) filter (where isinf(eIF4e_control_logTE)) as infinities, median(eIF4e_control_logTE) filter (where isfinite(eIF4e_control_logTE)) as finite_median from te_transcripts
union all
  select 'eIF4e_depletion_logTE' as column_name, count(*) filter (where isinf(eIF4e_depletion_logTE)) as infinities, median(eIF4e_depletion_logTE) filter (where isfinite(eIF4e_depletion_logTE)) as finite_median from te_transcripts
) where infinities > 0
