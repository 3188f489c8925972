-- Distinct Names each feature family keeps, against the folding-energy family.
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
f as (
  select Name,
    bool_or(Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null) as delta_g,
    bool_or(Name is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null) as lengths,
    bool_or(Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null and trunc(utr5_length) < length(tx_sequence)) as dicodon,
    bool_or(tx_sequence is not null and utr5_length is not null) as kozak,
    bool_or(tx_sequence is not null and utr5_length is not null and cds_length is not null and utr3_length is not null) as kmer
  from c group by Name
)
select 'lengths' as family, count(*) filter (where delta_g and not lengths) as missing_keys, count(*) filter (where lengths and not delta_g) as extra_keys from f
union all
select 'nucleotide' as family, count(*) filter (where delta_g and not delta_g) as missing_keys, count(*) filter (where delta_g and not delta_g) as extra_keys from f
union all
select 'wobble' as family, count(*) filter (where delta_g and not delta_g) as missing_keys, count(*) filter (where delta_g and not delta_g) as extra_keys from f
union all
select 'codon' as family, count(*) filter (where delta_g and not delta_g) as missing_keys, count(*) filter (where delta_g and not delta_g) as extra_keys from f
union all
select 'dicodon' as family, count(*) filter (where delta_g and not dicodon) as missing_keys, count(*) filter (where dicodon and not delta_g) as extra_keys from f
union all
select 'kozak' as family, count(*) filter (where delta_g and not kozak) as missing_keys, count(*) filter (where kozak and not delta_g) as extra_keys from f
union all
select 'kmer' as family, count(*) filter (where delta_g and not kmer) as missing_keys, count(*) filter (where kmer and not delta_g) as extra_keys from f
