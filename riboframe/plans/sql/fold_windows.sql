-- The two RNA windows the folding energy is scored on, with validity.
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
b as (
  select Name, replace(translate(tx_sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'T', 'U') as r,
         trunc(utr5_length)::bigint as u
  from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null
),
w as (
  select Name, '5p60' as "window", 0 as start, substring(r, 1, 60) as seq from b
  union all
  select Name, 'startCentered60', st, substring(r, st + 1, 60)
  from (select Name, r, case when length(r) <= 60 then 0 else greatest(0, least(u - 30, length(r) - 60)) end as st from b)
)
select Name, "window", start::integer as start, seq, coalesce(regexp_full_match(seq, '[ACGU]+'), false) as valid from w
