-- Distinct raw rows with NaN and negative lengths as null, and a validity flag.
with d as (select distinct * from te_transcripts),
c as (select Name, tx_sequence, case when isnan(tx_length) or tx_length < 0 then null else tx_length end as tx_length, case when isnan(utr5_length) or utr5_length < 0 then null else utr5_length end as utr5_length, case when isnan(cds_length) or cds_length < 0 then null else cds_length end as cds_length, case when isnan(utr3_length) or utr3_length < 0 then null else utr3_length end as utr3_length, case when isnan(eIF3d_control_logTE) then null else eIF3d_control_logTE end as eIF3d_control_logTE, case when isnan(eIF3d_depletion_logTE) then null else eIF3d_depletion_logTE end as eIF3d_depletion_logTE, case when isnan(eIF4e_control_logTE) then null else eIF4e_control_logTE end as eIF4e_control_logTE, case when isnan(eIF4e_depletion_logTE) then null else eIF4e_depletion_logTE end as eIF4e_depletion_logTE, received_at from d)
select *, coalesce(length(tx_sequence) > 0, false) and tx_length is not null and utr5_length is not null
          and cds_length is not null and utr3_length is not null as valid
from c
