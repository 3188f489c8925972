-- Rows missing a 5'UTR length, CDS length or sequence, with the reasons.
select Name,
  case when isnan(utr5_length) then null else utr5_length end as utr5_length,
  case when isnan(cds_length) then null else cds_length end as cds_length,
  received_at,
  concat_ws(',', case when utr5_length is null or isnan(utr5_length) then 'utr5_length' end,
                 case when cds_length is null or isnan(cds_length) then 'cds_length' end,
                 case when tx_sequence is null then 'tx_sequence' end) as reason
from te_transcripts
where utr5_length is null or isnan(utr5_length) or cds_length is null or isnan(cds_length) or tx_sequence is null
