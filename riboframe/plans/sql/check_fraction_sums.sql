-- Summary of the per-row sum of the three region fractions.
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
l as (
  select utr5_length as u, cds_length as c, utr3_length as v from c
  where Name is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null
),
t as (
  select case when u + c + v <> 0 then u / (u + c + v) end
       + case when u + c + v <> 0 then c / (u + c + v) end
       + case when u + c + v <> 0 then v / (u + c + v) end as total
  from l
)
select count(*) as rows, min(total) as min_total, max(total) as max_total, avg(total) as mean_total,
       coalesce(bool_and(coalesce(abs(total - 1) <= 1e-9, false)), true) as all_ok
from t
