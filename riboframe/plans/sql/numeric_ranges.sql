-- Min, max and count of values that are neither null nor NaN per double column.
select 'tx_length' as column_name, min(tx_length) filter (where not isnan(tx_length)) as min_value, max(tx_length) filter (where not isnan(tx_length)) as max_value, count(tx_length) filter (where not isnan(tx_length)) as present from te_transcripts
union all select 'utr5_length' as column_name, min(utr5_length) filter (where not isnan(utr5_length)) as min_value, max(utr5_length) filter (where not isnan(utr5_length)) as max_value, count(utr5_length) filter (where not isnan(utr5_length)) as present from te_transcripts
union all select 'cds_length' as column_name, min(cds_length) filter (where not isnan(cds_length)) as min_value, max(cds_length) filter (where not isnan(cds_length)) as max_value, count(cds_length) filter (where not isnan(cds_length)) as present from te_transcripts
union all select 'utr3_length' as column_name, min(utr3_length) filter (where not isnan(utr3_length)) as min_value, max(utr3_length) filter (where not isnan(utr3_length)) as max_value, count(utr3_length) filter (where not isnan(utr3_length)) as present from te_transcripts
union all select 'eIF3d_control_logTE' as column_name, min(eIF3d_control_logTE) filter (where not isnan(eIF3d_control_logTE)) as min_value, max(eIF3d_control_logTE) filter (where not isnan(eIF3d_control_logTE)) as max_value, count(eIF3d_control_logTE) filter (where not isnan(eIF3d_control_logTE)) as present from te_transcripts
union all select 'eIF3d_depletion_logTE' as column_name, min(eIF3d_depletion_logTE) filter (where not isnan(eIF3d_depletion_logTE)) as min_value, max(eIF3d_depletion_logTE) filter (where not isnan(eIF3d_depletion_logTE)) as max_value, count(eIF3d_depletion_logTE) filter (where not isnan(eIF3d_depletion_logTE)) as present from te_transcripts
union all select 'eIF4e_control_logTE' as column_name, min(eIF4e_control_logTE) filter (where not isnan(eIF4e_control_logTE)) as min_value, max(eIF4e_control_logTE) filter (where not isnan(eIF4e_control_logTE)) as max_value, count(eIF4e_control_logTE) filter (where not isnan(eIF4e_control_logTE)) as present from te_transcripts
union all select 'eIF4e_depletion_logTE' as column_name, min(eIF4e_depletion_logTE) filter (where not isnan(eIF4e_depletion_logTE)) as min_value, max(eIF4e_depletion_logTE) filter (where not isnan(eIF4e_depletion_logTE)) as max_value, count(eIF4e_depletion_logTE) filter (where not isnan(eIF4e_depletion_logTE)) as present from te_transcripts
