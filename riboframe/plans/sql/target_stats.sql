-- Mean and sample sd of the two log fold-change targets over all rows.
with t as (
  select case when isfinite(eIF3d_control_logTE) and isfinite(eIF3d_depletion_logTE) then eIF3d_control_logTE - eIF3d_depletion_logTE end as eIF3d_logFC,
         case when isfinite(eIF4e_control_logTE) and isfinite(eIF4e_depletion_logTE) then eIF4e_control_logTE - eIF4e_depletion_logTE end as eIF4e_logFC
  from te_transcripts
)
select 'eIF3d_logFC' as target, count(eIF3d_logFC) as n, avg(eIF3d_logFC) as mean, stddev_samp(eIF3d_logFC) as sd from t
union all
select 'eIF4e_logFC', count(eIF4e_logFC), avg(eIF4e_logFC), stddev_samp(eIF4e_logFC) from t
