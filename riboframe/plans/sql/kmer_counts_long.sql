-- Occurrences of every upper-case ACGT k-mer per row, region and k.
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
  select row_number() over () as rid, Name, tx_sequence as s, trunc(utr5_length)::bigint as u,
         trunc(cds_length)::bigint as cv
  from c where tx_sequence is not null and utr5_length is not null and cds_length is not null
               and utr3_length is not null
),
reg as (
  select rid, Name, 'utr5' as region, substring(s, 1, u) as x from b
  union all select rid, Name, 'cds', substring(s, u + 1, cv) from b
  union all select rid, Name, 'utr3', substring(s, u + cv + 1) from b
),
ks as (select unnest([2, 3, 4]) as k),
w as (
  select rid, Name, region, k, length(x) - k + 1 as windows,
         unnest(list_transform(range(0, greatest(length(x) - k + 1, 0)), lambda i: substring(x, i + 1, k))) as kmer
  from reg, ks
)
select Name, region, k::integer as k, kmer, count(*)::integer as occurrences, windows::integer as windows
from w where regexp_full_match(kmer, '[ACGT]+')
group by rid, Name, region, k, kmer, windows
