-- DNA and RNA spellings, ASCII upper-cased.
select Name, replace(translate(tx_sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'U', 'T') as dna_seq, replace(translate(tx_sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'T', 'U') as rna_seq
from te_transcripts where tx_sequence is not null
