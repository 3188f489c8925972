-- Ordered feature columns of every preset (or alias) that model_runs names.
with bases(b, bi) as (values ('A', 1), ('C', 2), ('G', 3), ('T', 4)),
regions(region, ri) as (values ('utr5', 1), ('cds', 2), ('utr3', 3)),
words(k, w, ord) as (
  select 2, a.b || b.b, a.bi * 10 + b.bi from bases a, bases b
  union all
  select 3, a.b || b.b || c.b, a.bi * 100 + b.bi * 10 + c.bi from bases a, bases b, bases c
  union all
  select 4, a.b || b.b || c.b || d.b, a.bi * 1000 + b.bi * 100 + c.bi * 10 + d.bi
  from bases a, bases b, bases c, bases d
),
kmer as (
  select 'kmer' as name, list(region || '_k' || k::varchar || '_' || w order by ri, k, ord) as cols
  from regions, words
),
fixed(name, cols) as (values
    ('lengths', ['tx_length', 'utr5_fraction', 'cds_fraction', 'utr3_fraction']),
    ('utr5_nt', ['utr5_A_pct', 'utr5_C_pct', 'utr5_G_pct', 'utr5_T_pct']),
    ('cds_nt', ['cds_A_pct', 'cds_C_pct', 'cds_G_pct', 'cds_T_pct']),
    ('utr3_nt', ['utr3_A_pct', 'utr3_C_pct', 'utr3_G_pct', 'utr3_T_pct']),
    ('tx_nt', ['tx_A_pct', 'tx_C_pct', 'tx_G_pct', 'tx_T_pct']),
    ('wobble', ['cds_wobble_A_pct', 'cds_wobble_C_pct', 'cds_wobble_G_pct', 'cds_wobble_T_pct']),
    ('kozak', ['-3_A', '-3_C', '-3_G', '-2_A', '-2_C', '-2_G', '-1_A', '-1_C', '-1_G', '+4_A', '+4_C', '+4_G', '+5_A', '+5_C', '+5_G']),
    ('min_dg', ['min_dg_5p60', 'min_dg_startCentered60']),
    ('dicodon', ['dicodon_count', 'dicodon_density']),
    ('codon', ['codon_AAA', 'codon_AAC', 'codon_AAG', 'codon_AAT', 'codon_ACA', 'codon_ACC', 'codon_ACG', 'codon_ACT', 'codon_AGA', 'codon_AGC', 'codon_AGG', 'codon_AGT', 'codon_ATA', 'codon_ATC', 'codon_ATG', 'codon_ATT', 'codon_CAA', 'codon_CAC', 'codon_CAG', 'codon_CAT', 'codon_CCA', 'codon_CCC', 'codon_CCG', 'codon_CCT', 'codon_CGA', 'codon_CGC', 'codon_CGG', 'codon_CGT', 'codon_CTA', 'codon_CTC', 'codon_CTG', 'codon_CTT', 'codon_GAA', 'codon_GAC', 'codon_GAG', 'codon_GAT', 'codon_GCA', 'codon_GCC', 'codon_GCG', 'codon_GCT', 'codon_GGA', 'codon_GGC', 'codon_GGG', 'codon_GGT', 'codon_GTA', 'codon_GTC', 'codon_GTG', 'codon_GTT', 'codon_TAA', 'codon_TAC', 'codon_TAG', 'codon_TAT', 'codon_TCA', 'codon_TCC', 'codon_TCG', 'codon_TCT', 'codon_TGA', 'codon_TGC', 'codon_TGG', 'codon_TGT', 'codon_TTA', 'codon_TTC', 'codon_TTG', 'codon_TTT']),
    ('aa', ['aa_A', 'aa_C', 'aa_D', 'aa_E', 'aa_F', 'aa_G', 'aa_H', 'aa_I', 'aa_K', 'aa_L', 'aa_M', 'aa_N', 'aa_P', 'aa_Q', 'aa_R', 'aa_S', 'aa_T', 'aa_V', 'aa_W', 'aa_Y']),
    ('non5_lengths', ['tx_length', 'cds_fraction'])
),
grp as (select * from fixed union all select * from kmer),
preset(name, groups) as (values
    ('basic', ['utr5_nt', 'cds_nt', 'utr3_nt', 'lengths']),
    ('basic_no5', ['cds_nt', 'utr3_nt', 'non5_lengths']),
    ('elongation', ['wobble', 'kozak', 'min_dg']),
    ('elongation_dicodon', ['wobble', 'kozak', 'min_dg', 'dicodon']),
    ('morefreq', ['utr5_nt', 'cds_nt', 'utr3_nt', 'lengths', 'codon', 'aa', 'kmer']),
    ('full', ['utr5_nt', 'cds_nt', 'utr3_nt', 'lengths', 'codon', 'aa', 'kmer', 'wobble', 'kozak', 'min_dg', 'dicodon']),
    ('full_model', ['min_dg', 'wobble', 'codon', 'aa', 'dicodon', 'kozak', 'utr5_nt', 'cds_nt', 'utr3_nt', 'tx_nt', 'kmer', 'lengths'])
),
alias(name, preset) as (values
    ('3_prime_dynamics', 'basic_no5'),
    ('Elongation_dynamics', 'elongation'),
    ('Elongation_dynamics_w_dicodon', 'elongation_dicodon'),
    ('codon_aa_lengths_kmers', 'morefreq')
),
expanded as (
  select p.name as preset, gi, g.cols
  from (select name, unnest(groups) as gname, generate_subscripts(groups, 1) as gi from preset) p
  join grp g on g.name = p.gname
),
flat as (
  select preset, gi, unnest(cols) as feature, generate_subscripts(cols, 1) as ci from expanded
),
ordered as (
  select preset, feature, row_number() over (partition by preset order by gi, ci) as position from flat
),
names as (
  select distinct feature_subset as feature_set from model_runs where feature_subset is not null
),
target as (
  select n.feature_set, coalesce(a.preset, n.feature_set) as preset
  from names n left join alias a on a.name = n.feature_set
)
select t.feature_set, o.position::integer as position, o.feature
from target t join ordered o on o.preset = t.preset
