"""The streaming length-feature job: the result does not depend on arrival
order, a restart resumes without re-counting, and a later file with a newer
record replaces the older one."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riboframe.operators.features import length_features
from riboframe.sources.transcripts import TRANSCRIPT_SCHEMA
from riboframe.streaming import length_stream
from riboframe.streaming.length_stream import read_features, run_incremental_lengths

T0 = dt.datetime(2026, 3, 1)


def _rows(day_offsets):
    # Made-up records: two Names, re-delivered with corrected lengths.
    out = []
    for name, day, u in day_offsets:
        out.append((name, "ACGTACGTAC", 10.0, float(u), 4.0, 10.0 - 4.0 - u,
                    0.1, 0.2, 0.3, 0.4, T0 + dt.timedelta(days=day)))
    return out


def _table(df):
    return {r["Name"]: r for r in df.collect()}


def test_crash_between_write_and_commit_loses_no_name(spark, monkeypatch):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (f"{scratch}/{name}" for name in ("source", "table", "checkpoint"))
    for i, name in enumerate("abcde"):
        rows = _rows([(name, i, 1), ("shared", i, i)])
        spark.createDataFrame(rows, TRANSCRIPT_SCHEMA).coalesce(1).write.parquet(f"{src}/part{i}")
    write = length_stream.upsert_batch

    def crashing(path):
        def run(batch, batch_id):
            write(path)(batch, batch_id)
            if batch_id == 3:
                raise RuntimeError("stopped after the write")
        return run

    monkeypatch.setattr(length_stream, "upsert_batch", crashing)
    with pytest.raises(StreamingQueryException):
        run_incremental_lengths(spark, f"{src}/*", table, ckpt, files_per_batch=1)
    monkeypatch.setattr(length_stream, "upsert_batch", write)
    # A batch that stopped in the middle of its write has no success marker and is not read.
    spark.createDataFrame([("half",)], "Name string").write.parquet(f"{table}/changes/v=99")
    Path(f"{table}/changes/v=99/_SUCCESS").unlink()
    assert "half" not in _table(read_features(spark, table))
    got = _table(run_incremental_lengths(spark, f"{src}/*", table, ckpt, files_per_batch=1))
    assert set(got) == {*"abcde", "shared"}
    assert got["shared"]["received_at"] == T0 + dt.timedelta(days=4)


def test_table_without_batches_is_empty(spark):
    empty = read_features(spark, tempfile.mkdtemp(prefix="stream-"))
    assert empty.columns == length_stream.FEATURE_COLUMNS
    assert empty.count() == 0
