-- Occurrences and share of each codon over every codon window of the sheet.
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
w as (
  select substring(tx_sequence, trunc(utr5_length)::bigint + 4, trunc(cds_length)::bigint) as win
  from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null
),
t as (select unnest(list_transform(range(0, length(win) // 3), lambda i: substring(win, 3 * i + 1, 3))) as codon from w),
code as (
  select unnest(['TTT','TTC','TTA','TTG','CTT','CTC','CTA','CTG','ATT','ATC','ATA','ATG','GTT','GTC','GTA','GTG',
                 'TCT','TCC','TCA','TCG','CCT','CCC','CCA','CCG','ACT','ACC','ACA','ACG','GCT','GCC','GCA','GCG',
                 'TAT','TAC','TAA','TAG','CAT','CAC','CAA','CAG','AAT','AAC','AAA','AAG','GAT','GAC','GAA','GAG',
                 'TGT','TGC','TGA','TGG','CGT','CGC','CGA','CGG','AGT','AGC','AGA','AGG','GGT','GGC','GGA','GGG']) as codon,
         unnest(['F','F','L','L','L','L','L','L','I','I','I','M','V','V','V','V',
                 'S','S','S','S','P','P','P','P','T','T','T','T','A','A','A','A',
                 'Y','Y','*','*','H','H','Q','Q','N','N','K','K','D','D','E','E',
                 'C','C','*','W','R','R','R','R','S','S','R','R','G','G','G','G']) as amino_acid
),
total as (select count(*) as n from t)
select code.codon, code.amino_acid, count(t.codon) as occurrences,
       case when total.n > 0 then count(t.codon) / total.n else 0.0 end as share
from code cross join total left join t on t.codon = code.codon
group by code.codon, code.amino_acid, total.n
