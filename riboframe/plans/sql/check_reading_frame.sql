-- Rows whose sliced CDS length is not a multiple of three.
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
  from te_transcripts
),
r as (
  select Name, s, u, cv,
    substring(s, 1, u) as utr5, substring(s, u + 1, cv) as cds, substring(s, u + cv + 1, v) as utr3, s as tx
  from (select Name, translate(tx_sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as s, trunc(utr5_length)::bigint as u,
               trunc(cds_length)::bigint as cv, trunc(utr3_length)::bigint as v
        from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null)
)
select count(*) as rows, count(*) filter (where length(cds) % 3 <> 0) as off_frame,
       case when count(*) > 0 then 100.0 * count(*) filter (where length(cds) % 3 <> 0) / count(*) end as off_frame_pct
from r
