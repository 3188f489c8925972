"""The audit of written feature tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riboframe.operators.features import fold_windows, length_features
from riboframe.operators.table_audit import audit_tables, column_profile, profile_tables
from riboframe.plans.audit_jobs import audit_feature_tables_job, key_parity_job
from riboframe.sources.tables import read_table, read_written_tables


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_feature_tables_agree_with_the_other_audits(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r["table_name"]: r for r in audit_feature_tables_job(spark, data).collect()}
    assert {n: r["columns"] for n, r in got.items()} == {
        "delta_g": 7, "wobble": 5, "codon": 85, "dicodon": 3, "kozak": 16, "nucleotide": 17, "kmer": 1009, "lengths": 5}
    parity = {r["family"]: (r["missing_keys"], r["extra_keys"]) for r in key_parity_job(spark, data).collect()}
    assert {n: (r["missing_names"], r["extra_names"]) for n, r in got.items() if n != "delta_g"} == parity
    sheet = read_table(spark, data, "te_transcripts")
    nulls = {"delta_g": fold_windows(sheet).where("not valid").count(),
             "lengths": 3 * length_features(sheet).where("cds_fraction is null").count()}
    assert {n: r["null_cells"] for n, r in got.items()} == {n: nulls.get(n, 0) for n in got}
    assert {r["same_rows"] for r in got.values()} == {False} and {r["colliding_columns"] for r in got.values()} == {0}


def test_absent_tables_are_reported_and_broken_ones_fail(spark, tmp_path):
    first = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", None), (None, float("-inf"))], "Name string, x double")
    third = spark.createDataFrame([("a", 1, "p"), ("c", 2, "q"), ("c", 2, "é"), ("c", None, None)], "Name string, x int, y string")
    first.write.parquet(f"{tmp_path}/first")
    third.write.parquet(f"{tmp_path}/third")
    tables = read_written_tables(spark, {n: f"{tmp_path}/{n}" for n in ("first", "second", "third")})
    profile = profile_tables(spark, tables)
    got = [tuple(r) for r in audit_tables(spark, tables, profile).collect()]
    assert got == [("first", 4, 2, 2, 1, 0, 0, 0, False), ("second", None, None, None, None, None, None, None, False),
                   ("third", 4, 3, 2, 2, 2, 1, 1, False)]
    ranges = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in profile.select(
        "table_name", "column_name", "nulls", "minimum", "maximum", "first_text", "last_text").collect()}
    assert ranges["first", "x"] == (1, float("-inf"), 1.0, None, None) and ranges["third", "y"] == (1, None, None, "p", "é")
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_written_tables(spark, {"broken": f"{tmp_path}/broken"})["broken"].agg(F.count(F.lit(1))).collect()


def test_wide_tables_are_scanned_in_batches(spark, tmp_path):
    spark.range(3).select("id", *[(F.col("id") * i).cast("double").alias(f"x{i}") for i in range(150)]).write.parquet(f"{tmp_path}/wide")
    profile = column_profile(spark.read.parquet(f"{tmp_path}/wide"))
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Batched: true" in plan and "Batched: false" not in plan
    got = {r["column_name"]: (r["nulls"], r["minimum"], r["maximum"]) for r in profile.collect()}
    assert got == {"id": (0, 0, 2), **{f"x{i}": (0, 0, 2 * i) for i in range(150)}}
