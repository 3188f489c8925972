-- The cleaned basic design matrix with both log fold-change targets.
with c as (
  select Name, tx_sequence,
    case when isnan(tx_length) or tx_length < 0 then null else tx_length end as tx_length,
    case when isnan(utr5_length) or utr5_length < 0 then null else utr5_length end as utr5_length,
    case when isnan(cds_length) or cds_length < 0 then null else cds_length end as cds_length,
    case when isnan(utr3_length) or utr3_length < 0 then null else utr3_length end as utr3_length,
    case when isnan(eIF3d_control_logTE) then null else eIF3d_control_logTE end as eIF3d_control_logTE,
    case when isnan(eIF3d_depletion_logTE) then null else eIF3d_depletion_logTE end as eIF3d_depletion_logTE,
    case when isnan(eIF4e_control_logTE) then null else eIF4e_control_logTE end as eIF4e_control_logTE,
    case when isnan(eIF4e_depletion_logTE) then null else eIF4e_depletion_logTE end as eIF4e_depletion_logTE,
    received_at
  from (select distinct * from te_transcripts)
),
b as (
  select Name, translate(tx_sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as s, trunc(utr5_length)::bigint as u, trunc(cds_length)::bigint as cv,
         trunc(utr3_length)::bigint as v, tx_length, utr5_length, cds_length, utr3_length,
         case when isfinite(eIF3d_control_logTE) and isfinite(eIF3d_depletion_logTE) then eIF3d_control_logTE - eIF3d_depletion_logTE end as eIF3d_logFC,
         case when isfinite(eIF4e_control_logTE) and isfinite(eIF4e_depletion_logTE) then eIF4e_control_logTE - eIF4e_depletion_logTE end as eIF4e_logFC
  from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null
),
r as (select *, substring(s, 1, u) as utr5, substring(s, u + 1, cv) as cds, substring(s, u + cv + 1, v) as utr3 from b),
m as (
  select Name, case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'A', ''))) / length(utr5) else 0.0 end as utr5_A_pct, case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'C', ''))) / length(utr5) else 0.0 end as utr5_C_pct, case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'G', ''))) / length(utr5) else 0.0 end as utr5_G_pct, case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'T', ''))) / length(utr5) else 0.0 end as utr5_T_pct, case when length(cds) > 0 then (length(cds) - length(replace(cds, 'A', ''))) / length(cds) else 0.0 end as cds_A_pct, case when length(cds) > 0 then (length(cds) - length(replace(cds, 'C', ''))) / length(cds) else 0.0 end as cds_C_pct, case when length(cds) > 0 then (length(cds) - length(replace(cds, 'G', ''))) / length(cds) else 0.0 end as cds_G_pct, case when length(cds) > 0 then (length(cds) - length(replace(cds, 'T', ''))) / length(cds) else 0.0 end as cds_T_pct, case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'A', ''))) / length(utr3) else 0.0 end as utr3_A_pct, case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'C', ''))) / length(utr3) else 0.0 end as utr3_C_pct, case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'G', ''))) / length(utr3) else 0.0 end as utr3_G_pct, case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'T', ''))) / length(utr3) else 0.0 end as utr3_T_pct,
    ln(1 + tx_length) as tx_length,
  case when utr5_length + cds_length + utr3_length <> 0 then utr5_length / (utr5_length + cds_length + utr3_length) end as utr5_fraction,
  case when utr5_length + cds_length + utr3_length <> 0 then cds_length / (utr5_length + cds_length + utr3_length) end as cds_fraction,
  case when utr5_length + cds_length + utr3_length <> 0 then utr3_length / (utr5_length + cds_length + utr3_length) end as utr3_fraction, eIF3d_logFC, eIF4e_logFC
  from r
),
mc as (
  select Name, case when isfinite(utr5_A_pct) then utr5_A_pct end as utr5_A_pct, case when isfinite(utr5_C_pct) then utr5_C_pct end as utr5_C_pct, case when isfinite(utr5_G_pct) then utr5_G_pct end as utr5_G_pct, case when isfinite(utr5_T_pct) then utr5_T_pct end as utr5_T_pct, case when isfinite(cds_A_pct) then cds_A_pct end as cds_A_pct, case when isfinite(cds_C_pct) then cds_C_pct end as cds_C_pct, case when isfinite(cds_G_pct) then cds_G_pct end as cds_G_pct, case when isfinite(cds_T_pct) then cds_T_pct end as cds_T_pct, case when isfinite(utr3_A_pct) then utr3_A_pct end as utr3_A_pct, case when isfinite(utr3_C_pct) then utr3_C_pct end as utr3_C_pct, case when isfinite(utr3_G_pct) then utr3_G_pct end as utr3_G_pct, case when isfinite(utr3_T_pct) then utr3_T_pct end as utr3_T_pct, case when isfinite(tx_length) then tx_length end as tx_length, case when isfinite(utr5_fraction) then utr5_fraction end as utr5_fraction, case when isfinite(cds_fraction) then cds_fraction end as cds_fraction, case when isfinite(utr3_fraction) then utr3_fraction end as utr3_fraction, eIF3d_logFC, eIF4e_logFC from m
),
clean as (
  select * from mc where utr5_A_pct is not null and utr5_C_pct is not null and utr5_G_pct is not null and utr5_T_pct is not null and cds_A_pct is not null and cds_C_pct is not null and cds_G_pct is not null and cds_T_pct is not null and utr3_A_pct is not null and utr3_C_pct is not null and utr3_G_pct is not null and utr3_T_pct is not null and tx_length is not null and utr5_fraction is not null and cds_fraction is not null and utr3_fraction is not null and eIF3d_logFC is not null and eIF4e_logFC is not null
)
select * from clean
