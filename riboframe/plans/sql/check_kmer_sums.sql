-- Per region and k: rows whose k-mer frequencies sum to one, empty rows and the rest.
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
  select tx_sequence as s, trunc(utr5_length)::bigint as u, trunc(cds_length)::bigint as cv
  from c where tx_sequence is not null and utr5_length is not null and cds_length is not null
               and utr3_length is not null
),
reg as (
  select 'utr5' as region, substring(s, 1, u) as x from b
  union all select 'cds', substring(s, u + 1, cv) from b
  union all select 'utr3', substring(s, u + cv + 1) from b
),
ks as (select unnest([2, 3, 4]) as k),
w as (
  select region, k, length(x) - k + 1 as windows,
         len(list_filter(list_transform(range(0, greatest(length(x) - k + 1, 0)), lambda i: substring(x, i + 1, k)),
                         lambda y: regexp_full_match(y, '[ACGT]+'))) as counted
  from reg, ks
),
f as (
  select region, k, windows <= 0 as empty,
         abs((case when windows > 0 then counted / windows else 0.0 end) - 1) <= 1e-6 as ok
  from w
)
select region, k::integer as k, count(*) as rows, count(*) filter (where ok) as ok_rows,
       count(*) filter (where empty) as empty_rows, count(*) filter (where not ok and not empty) as other_rows
from f group by region, k
