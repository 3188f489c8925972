-- Missing values (null, or NaN in double columns) per column of the sheet.
select column_name, missing from (
  select 'Name' as column_name, count(*) filter (where Name is null) as missing from te_transcripts
  union all select 'tx_sequence', count(*) filter (where tx_sequence is null) from te_transcripts
  union all select 'tx_length', count(*) filter (where tx_length is null or isnan(tx_length)) from te_transcripts
  union all select 'utr5_length', count(*) filter (where utr5_length is null or isnan(utr5_length)) from te_transcripts
  union all select 'cds_length', count(*) filter (where cds_length is null or isnan(cds_length)) from te_transcripts
  union all select 'utr3_length', count(*) filter (where utr3_length is null or isnan(utr3_length)) from te_transcripts
  union all select 'eIF3d_control_logTE', count(*) filter (where eIF3d_control_logTE is null or isnan(eIF3d_control_logTE)) from te_transcripts
  union all select 'eIF3d_depletion_logTE', count(*) filter (where eIF3d_depletion_logTE is null or isnan(eIF3d_depletion_logTE)) from te_transcripts
  union all select 'eIF4e_control_logTE', count(*) filter (where eIF4e_control_logTE is null or isnan(eIF4e_control_logTE)) from te_transcripts
  union all select 'eIF4e_depletion_logTE', count(*) filter (where eIF4e_depletion_logTE is null or isnan(eIF4e_depletion_logTE)) from te_transcripts
  union all select 'received_at', count(*) filter (where received_at is null) from te_transcripts
) where missing > 0
