-- (Name, region, total) where the four base shares of a region miss 1.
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
),
t as (
  select Name, 'utr5' as region, case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'A', ''))) / length(utr5) else 0.0 end + case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'C', ''))) / length(utr5) else 0.0 end + case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'G', ''))) / length(utr5) else 0.0 end + case when length(utr5) > 0 then (length(utr5) - length(replace(utr5, 'T', ''))) / length(utr5) else 0.0 end as total from r
  union all
  select Name, 'cds' as region, case when length(cds) > 0 then (length(cds) - length(replace(cds, 'A', ''))) / length(cds) else 0.0 end + case when length(cds) > 0 then (length(cds) - length(replace(cds, 'C', ''))) / length(cds) else 0.0 end + case when length(cds) > 0 then (length(cds) - length(replace(cds, 'G', ''))) / length(cds) else 0.0 end + case when length(cds) > 0 then (length(cds) - length(replace(cds, 'T', ''))) / length(cds) else 0.0 end as total from r
  union all
  select Name, 'utr3' as region, case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'A', ''))) / length(utr3) else 0.0 end + case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'C', ''))) / length(utr3) else 0.0 end + case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'G', ''))) / length(utr3) else 0.0 end + case when length(utr3) > 0 then (length(utr3) - length(replace(utr3, 'T', ''))) / length(utr3) else 0.0 end as total from r
  union all
  select Name, 'tx' as region, case when length(tx) > 0 then (length(tx) - length(replace(tx, 'A', ''))) / length(tx) else 0.0 end + case when length(tx) > 0 then (length(tx) - length(replace(tx, 'C', ''))) / length(tx) else 0.0 end + case when length(tx) > 0 then (length(tx) - length(replace(tx, 'G', ''))) / length(tx) else 0.0 end + case when length(tx) > 0 then (length(tx) - length(replace(tx, 'T', ''))) / length(tx) else 0.0 end as total from r
)
select Name, region, total from t where abs(total - 1) > 1e-4
