-- Length features of the latest record of every Name.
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
l as (
  select * from (
    select *, row_number() over (partition by Name order by received_at desc,
                                 eIF3d_depletion_logTE desc nulls last, eIF4e_depletion_logTE desc nulls last,
                            tx_sequence desc nulls last, tx_length desc nulls last, utr5_length desc nulls last,
                            cds_length desc nulls last, utr3_length desc nulls last,
                            eIF3d_control_logTE desc nulls last, eIF4e_control_logTE desc nulls last) as rn
    from c
  ) where rn = 1
),
ok as (
  select *, tx_length is not null and utr5_length is not null and cds_length is not null and utr3_length is not null as complete
  from l
)
select Name, received_at,
  case when complete then ln(1 + tx_length) end as tx_length,
  case when complete and utr5_length + cds_length + utr3_length <> 0 then utr5_length / (utr5_length + cds_length + utr3_length) end as utr5_fraction,
  case when complete and utr5_length + cds_length + utr3_length <> 0 then cds_length / (utr5_length + cds_length + utr3_length) end as cds_fraction,
  case when complete and utr5_length + cds_length + utr3_length <> 0 then utr3_length / (utr5_length + cds_length + utr3_length) end as utr3_fraction
from ok
