-- Occurrences of each inhibitory codon pair per row.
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
d as (
  select row_number() over () as rid, Name,
         replace(translate(substring(tx_sequence, trunc(utr5_length)::bigint + 1), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'U', 'T') as t
  from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null and trunc(utr5_length) < length(tx_sequence)
),
p as (
  select rid, Name, list_filter(list_transform(range(0, greatest(length(t) - 5, 0), 3), lambda i: substring(t, i + 1, 6)),
                                lambda x: not contains(x, 'N')) as pairs
  from d
),
u as (select rid, Name, unnest(pairs) as dicodon from p)
select Name, dicodon, count(*)::integer as occurrences
from u where list_contains(['AGGCGA', 'AGGCGG', 'ATACGA', 'ATACGG', 'CGAATA', 'CGACCG', 'CGACGA', 'CGACGG', 'CGACTG', 'CGAGCG', 'CTCATA', 'CTCCCG', 'CTGATA', 'CTGCCG', 'CTGCGA', 'CTTCTG', 'GTACCG'], dicodon)
group by rid, Name, dicodon
