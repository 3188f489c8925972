-- Rows in, distinct rows out and exact duplicates removed.
select (select count(*) from te_transcripts) as rows_in,
       (select count(*) from (select distinct * from te_transcripts)) as rows_out,
       (select count(*) from te_transcripts) - (select count(*) from (select distinct * from te_transcripts)) as removed
