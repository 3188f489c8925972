-- Both sign conventions of the per-condition response, one row per sheet row.
select Name,
  case when isfinite(eIF3d_control_logTE) and isfinite(eIF3d_depletion_logTE) then eIF3d_control_logTE - eIF3d_depletion_logTE end as eIF3d_logFC,
  case when isfinite(eIF4e_control_logTE) and isfinite(eIF4e_depletion_logTE) then eIF4e_control_logTE - eIF4e_depletion_logTE end as eIF4e_logFC,
  case when isfinite(eIF3d_depletion_logTE) and isfinite(eIF3d_control_logTE) then eIF3d_depletion_logTE - eIF3d_control_logTE end as eIF3d_TE_diff,
  case when isfinite(eIF4e_depletion_logTE) and isfinite(eIF4e_control_logTE) then eIF4e_depletion_logTE - eIF4e_control_logTE end as eIF4e_TE_diff
from te_transcripts
