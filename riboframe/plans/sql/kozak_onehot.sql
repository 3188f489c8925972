-- A/C/G flags at the Kozak positions around the start codon; out of range is all zeros.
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
b as (select Name, tx_sequence as s, trunc(utr5_length)::bigint as u from c
      where tx_sequence is not null and utr5_length is not null)
select Name,
  case when u + (-3) >= 0 and u + (-3) < length(s) and substring(s, u + (-3) + 1, 1) = 'A' then 1 else 0 end as "-3_A",
  case when u + (-3) >= 0 and u + (-3) < length(s) and substring(s, u + (-3) + 1, 1) = 'C' then 1 else 0 end as "-3_C",
  case when u + (-3) >= 0 and u + (-3) < length(s) and substring(s, u + (-3) + 1, 1) = 'G' then 1 else 0 end as "-3_G",
  case when u + (-2) >= 0 and u + (-2) < length(s) and substring(s, u + (-2) + 1, 1) = 'A' then 1 else 0 end as "-2_A",
  case when u + (-2) >= 0 and u + (-2) < length(s) and substring(s, u + (-2) + 1, 1) = 'C' then 1 else 0 end as "-2_C",
  case when u + (-2) >= 0 and u + (-2) < length(s) and substring(s, u + (-2) + 1, 1) = 'G' then 1 else 0 end as "-2_G",
  case when u + (-1) >= 0 and u + (-1) < length(s) and substring(s, u + (-1) + 1, 1) = 'A' then 1 else 0 end as "-1_A",
  case when u + (-1) >= 0 and u + (-1) < length(s) and substring(s, u + (-1) + 1, 1) = 'C' then 1 else 0 end as "-1_C",
  case when u + (-1) >= 0 and u + (-1) < length(s) and substring(s, u + (-1) + 1, 1) = 'G' then 1 else 0 end as "-1_G",
  case when u + (3) >= 0 and u + (3) < length(s) and substring(s, u + (3) + 1, 1) = 'A' then 1 else 0 end as "+4_A",
  case when u + (3) >= 0 and u + (3) < length(s) and substring(s, u + (3) + 1, 1) = 'C' then 1 else 0 end as "+4_C",
  case when u + (3) >= 0 and u + (3) < length(s) and substring(s, u + (3) + 1, 1) = 'G' then 1 else 0 end as "+4_G",
  case when u + (4) >= 0 and u + (4) < length(s) and substring(s, u + (4) + 1, 1) = 'A' then 1 else 0 end as "+5_A",
  case when u + (4) >= 0 and u + (4) < length(s) and substring(s, u + (4) + 1, 1) = 'C' then 1 else 0 end as "+5_C",
  case when u + (4) >= 0 and u + (4) < length(s) and substring(s, u + (4) + 1, 1) = 'G' then 1 else 0 end as "+5_G"
from b
