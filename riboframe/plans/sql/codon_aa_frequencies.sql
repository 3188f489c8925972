-- Shares of the 64 codons and 20 amino acids among the complete triplets of the codon window.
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
  select Name, substring(tx_sequence, trunc(utr5_length)::bigint + 4, trunc(cds_length)::bigint) as win
  from c where Name is not null and tx_sequence is not null and tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null and eIF3d_control_logTE is not null and eIF3d_depletion_logTE is not null and eIF4e_control_logTE is not null and eIF4e_depletion_logTE is not null
),
t as (
  select Name, list_transform(range(0, length(win) // 3), lambda i: substring(win, 3 * i + 1, 3)) as trip,
         length(win) // 3 as n
  from w
)
select Name,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AAA')) / n else 0.0 end as codon_AAA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AAC')) / n else 0.0 end as codon_AAC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AAG')) / n else 0.0 end as codon_AAG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AAT')) / n else 0.0 end as codon_AAT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ACA')) / n else 0.0 end as codon_ACA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ACC')) / n else 0.0 end as codon_ACC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ACG')) / n else 0.0 end as codon_ACG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ACT')) / n else 0.0 end as codon_ACT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AGA')) / n else 0.0 end as codon_AGA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AGC')) / n else 0.0 end as codon_AGC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AGG')) / n else 0.0 end as codon_AGG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'AGT')) / n else 0.0 end as codon_AGT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ATA')) / n else 0.0 end as codon_ATA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ATC')) / n else 0.0 end as codon_ATC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ATG')) / n else 0.0 end as codon_ATG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'ATT')) / n else 0.0 end as codon_ATT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CAA')) / n else 0.0 end as codon_CAA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CAC')) / n else 0.0 end as codon_CAC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CAG')) / n else 0.0 end as codon_CAG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CAT')) / n else 0.0 end as codon_CAT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CCA')) / n else 0.0 end as codon_CCA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CCC')) / n else 0.0 end as codon_CCC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CCG')) / n else 0.0 end as codon_CCG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CCT')) / n else 0.0 end as codon_CCT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CGA')) / n else 0.0 end as codon_CGA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CGC')) / n else 0.0 end as codon_CGC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CGG')) / n else 0.0 end as codon_CGG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CGT')) / n else 0.0 end as codon_CGT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CTA')) / n else 0.0 end as codon_CTA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CTC')) / n else 0.0 end as codon_CTC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CTG')) / n else 0.0 end as codon_CTG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'CTT')) / n else 0.0 end as codon_CTT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GAA')) / n else 0.0 end as codon_GAA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GAC')) / n else 0.0 end as codon_GAC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GAG')) / n else 0.0 end as codon_GAG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GAT')) / n else 0.0 end as codon_GAT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GCA')) / n else 0.0 end as codon_GCA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GCC')) / n else 0.0 end as codon_GCC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GCG')) / n else 0.0 end as codon_GCG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GCT')) / n else 0.0 end as codon_GCT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GGA')) / n else 0.0 end as codon_GGA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GGC')) / n else 0.0 end as codon_GGC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GGG')) / n else 0.0 end as codon_GGG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GGT')) / n else 0.0 end as codon_GGT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GTA')) / n else 0.0 end as codon_GTA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GTC')) / n else 0.0 end as codon_GTC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GTG')) / n else 0.0 end as codon_GTG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'GTT')) / n else 0.0 end as codon_GTT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TAA')) / n else 0.0 end as codon_TAA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TAC')) / n else 0.0 end as codon_TAC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TAG')) / n else 0.0 end as codon_TAG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TAT')) / n else 0.0 end as codon_TAT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TCA')) / n else 0.0 end as codon_TCA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TCC')) / n else 0.0 end as codon_TCC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TCG')) / n else 0.0 end as codon_TCG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TCT')) / n else 0.0 end as codon_TCT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TGA')) / n else 0.0 end as codon_TGA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TGC')) / n else 0.0 end as codon_TGC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TGG')) / n else 0.0 end as codon_TGG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TGT')) / n else 0.0 end as codon_TGT,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TTA')) / n else 0.0 end as codon_TTA,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TTC')) / n else 0.0 end as codon_TTC,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TTG')) / n else 0.0 end as codon_TTG,
  case when n > 0 then len(list_filter(trip, lambda x: x = 'TTT')) / n else 0.0 end as codon_TTT,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'GCA')) + len(list_filter(trip, lambda x: x = 'GCC')) + len(list_filter(trip, lambda x: x = 'GCG')) + len(list_filter(trip, lambda x: x = 'GCT'))) / n else 0.0 end as aa_A,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'TGC')) + len(list_filter(trip, lambda x: x = 'TGT'))) / n else 0.0 end as aa_C,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'GAC')) + len(list_filter(trip, lambda x: x = 'GAT'))) / n else 0.0 end as aa_D,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'GAA')) + len(list_filter(trip, lambda x: x = 'GAG'))) / n else 0.0 end as aa_E,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'TTC')) + len(list_filter(trip, lambda x: x = 'TTT'))) / n else 0.0 end as aa_F,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'GGA')) + len(list_filter(trip, lambda x: x = 'GGC')) + len(list_filter(trip, lambda x: x = 'GGG')) + len(list_filter(trip, lambda x: x = 'GGT'))) / n else 0.0 end as aa_G,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'CAC')) + len(list_filter(trip, lambda x: x = 'CAT'))) / n else 0.0 end as aa_H,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'ATA')) + len(list_filter(trip, lambda x: x = 'ATC')) + len(list_filter(trip, lambda x: x = 'ATT'))) / n else 0.0 end as aa_I,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'AAA')) + len(list_filter(trip, lambda x: x = 'AAG'))) / n else 0.0 end as aa_K,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'CTA')) + len(list_filter(trip, lambda x: x = 'CTC')) + len(list_filter(trip, lambda x: x = 'CTG')) + len(list_filter(trip, lambda x: x = 'CTT')) + len(list_filter(trip, lambda x: x = 'TTA')) + len(list_filter(trip, lambda x: x = 'TTG'))) / n else 0.0 end as aa_L,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'ATG'))) / n else 0.0 end as aa_M,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'AAC')) + len(list_filter(trip, lambda x: x = 'AAT'))) / n else 0.0 end as aa_N,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'CCA')) + len(list_filter(trip, lambda x: x = 'CCC')) + len(list_filter(trip, lambda x: x = 'CCG')) + len(list_filter(trip, lambda x: x = 'CCT'))) / n else 0.0 end as aa_P,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'CAA')) + len(list_filter(trip, lambda x: x = 'CAG'))) / n else 0.0 end as aa_Q,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'AGA')) + len(list_filter(trip, lambda x: x = 'AGG')) + len(list_filter(trip, lambda x: x = 'CGA')) + len(list_filter(trip, lambda x: x = 'CGC')) + len(list_filter(trip, lambda x: x = 'CGG')) + len(list_filter(trip, lambda x: x = 'CGT'))) / n else 0.0 end as aa_R,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'AGC')) + len(list_filter(trip, lambda x: x = 'AGT')) + len(list_filter(trip, lambda x: x = 'TCA')) + len(list_filter(trip, lambda x: x = 'TCC')) + len(list_filter(trip, lambda x: x = 'TCG')) + len(list_filter(trip, lambda x: x = 'TCT'))) / n else 0.0 end as aa_S,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'ACA')) + len(list_filter(trip, lambda x: x = 'ACC')) + len(list_filter(trip, lambda x: x = 'ACG')) + len(list_filter(trip, lambda x: x = 'ACT'))) / n else 0.0 end as aa_T,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'GTA')) + len(list_filter(trip, lambda x: x = 'GTC')) + len(list_filter(trip, lambda x: x = 'GTG')) + len(list_filter(trip, lambda x: x = 'GTT'))) / n else 0.0 end as aa_V,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'TGG'))) / n else 0.0 end as aa_W,
  case when n > 0 then (len(list_filter(trip, lambda x: x = 'TAC')) + len(list_filter(trip, lambda x: x = 'TAT'))) / n else 0.0 end as aa_Y
from t
