-- Names occurring more than once, with whether all their rows are identical.
select Name, count(*) as occurrences, count(*) - 1 as extra,
       count(distinct row(Name, tx_sequence, tx_length, utr5_length, cds_length, utr3_length, eIF3d_control_logTE, eIF3d_depletion_logTE, eIF4e_control_logTE, eIF4e_depletion_logTE, received_at)) = 1 as identical
from te_transcripts
group by Name
having count(*) > 1
