"""Letter, codon-pair and folding kernels against plain Python, and how rows are spread for them."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riboframe.functions.constants import INHIBITORY_DICODONS
from riboframe.functions.counting import codon_counts, codon_pairs, region_letters, region_word_shares
from riboframe.operators import features as feat
from riboframe.sources.transcripts import TRANSCRIPT_SCHEMA, complete_rows

# Made-up strings: short, empty, of mixed case, with U, N and letters of several bytes.
STRINGS = ["", "A", "acgtuACGTUnN", "ATGé" * 9, "\U0001f9ecCGACGGCGA" * 5, None,
           *["".join(np.random.default_rng(i).choice(list("ACGTUNacgt"), 40 + i)) for i in range(20)],
           "AT" + "".join(INHIBITORY_DICODONS) + "CGANGGC"]
BOUNDS = [(u, c, v) for u in (0, 2, 7, 90) for c in (0, 5, 30) for v in (0, 4, 500)]


def test_region_letters_equal_plain_counts():
    for u, c, v in BOUNDS:
        found = region_letters(pa.array(STRINGS), *[pa.array([x] * len(STRINGS)) for x in (u, c, v)])
        for i, s in enumerate(STRINGS):
            s = s or ""
            cds = s[u:u + c]
            parts = {"utr5": s[:u], "cds": cds, "utr3": s[u + c:u + c + v], "tx": s, "wobble": cds[2::3]}
            for region, part in parts.items():
                want = [part.upper().count(b) for b in "ACGT"] + [len(part)]
                assert found[region][i].tolist() == want, (region, s, u, c, v)


def test_word_shares_of_regions_equal_plain_counts():
    names = [(r, k, w) for r in (2, 0) for k in (1, 3) for w in map("".join, product("ACGT", repeat=k))]
    for u, c in {(u, c) for u, c, _ in BOUNDS}:
        found = region_word_shares(pa.array(STRINGS), *[pa.array([x] * len(STRINGS)) for x in (u, c)], (1, 3), [2, 0])
        for i, s in enumerate(STRINGS):
            parts = [(s or "")[:u], None, (s or "")[u + c:]]
            windows = {(r, k): [parts[r][at:at + k] for at in range(len(parts[r]) - k + 1)] for r in (0, 2) for k in (1, 3)}
            want = [windows[r, k].count(w) / max(len(windows[r, k]), 1) for r, k, w in names]
            assert found[i].tolist() == want, (s, u, c)


def test_codon_counts_equal_plain_counts():
    names = ["".join(w) for w in product("ACGT", repeat=3)]
    for start, length in product((0, 3, 10, 93), (0, 5, 30, 500)):
        counts, triplets = codon_counts(pa.array(STRINGS), *[np.full(len(STRINGS), x) for x in (start, length)])
        for i, s in enumerate(STRINGS):
            window = (s or "")[start:start + length]
            codons = [window[at:at + 3] for at in range(0, len(window) - 2, 3)]
            assert triplets[i] == len(codons) and counts[i].tolist() == [codons.count(w) for w in names], (s, start, length)


def test_codon_pairs_equal_plain_scan():
    for u in (0, 1, 2, 5, 39, 90):
        hits, counted = codon_pairs(pa.array(STRINGS), pa.array([u] * len(STRINGS)), INHIBITORY_DICODONS)
        for i, s in enumerate(STRINGS):
            t = (s or "")[u:].upper().replace("U", "T")
            pairs = [t[at:at + 6] for at in range(0, len(t) - 5, 3)]
            pairs = [p for p in pairs if "N" not in p]
            assert (hits[i], counted[i]) == (sum(p in INHIBITORY_DICODONS for p in pairs), len(pairs)), (s, u)


def _sheet(spark, folder, rows: int):
    """A sheet stored as one row group, which a scan of many partitions reads in one task."""
    values = [F.concat(F.lit("T"), "id"), F.repeat(F.lit("ACGTTGCA"), 20), *[F.lit(float(x)) for x in (160, 30, 90, 40, 1, 2, 3, 4)],
              F.timestamp_seconds("id")]
    spark.range(rows, numPartitions=1).select(
        *[v.alias(f.name) for v, f in zip(values, TRANSCRIPT_SCHEMA.fields)]).write.parquet(folder)
    return spark.read.schema(TRANSCRIPT_SCHEMA).parquet(folder)


def test_one_row_group_is_spread_over_all_cores(spark, tmp_path):
    cut = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(cut)
    try:
        spark.conf.set(cut, "1024")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        tasks = complete_rows(_sheet(spark, f"{tmp_path}/sheet", 2000)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(cut, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in tasks) < 1000


def test_wobble_shares_make_no_array_of_codons(spark, tmp_path):
    table = feat.wobble_composition(_sheet(spark, f"{tmp_path}/sheet", 10))
    assert "regexp" not in table._jdf.queryExecution().executedPlan().toString()
    cds = ("ACGTTGCA" * 20)[30:120]
    assert list(table.first())[1:] == [cds[2::3].count(b) / 30 for b in "ACGT"]
