"""Physical plans: feature families are row-local (no keyed shuffle; a
single-partition input is only spread round-robin over the cores) and read
only the columns they use; run-log metrics shuffle twice at most."""

from __future__ import annotations

import re

import pytest

from riboframe.operators import features as feat, runlogs
from riboframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _keyed_exchanges(plan: str) -> int:
    """Exchanges other than a round-robin spread of the input."""
    return sum(1 for line in plan.splitlines()
               if "Exchange" in line and "RoundRobinPartitioning" not in line)


def _read_schema(plan: str) -> set[str]:
    """Columns the Parquet scan reads (its output list)."""
    m = re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    assert m, plan
    return {field.split("#")[0] for field in m.group(1).split(",")}


@pytest.fixture(scope="module")
def sheet(spark, sample_dir):
    return read_table(spark, sample_dir, "te_transcripts")


@pytest.mark.parametrize("family,columns", [
    (feat.length_features, {"Name", "tx_length", "utr5_length", "cds_length", "utr3_length"}),
    (feat.kozak_onehot, {"Name", "tx_sequence", "utr5_length"}),
    (feat.kmer_frequencies, {"Name", "tx_sequence", "utr5_length", "cds_length", "utr3_length"}),
])
def test_families_prune_columns_and_do_not_shuffle(sheet, family, columns):
    plan = _plan(family(sheet))
    assert _keyed_exchanges(plan) == 0
    assert _read_schema(plan) == columns


def test_composition_does_not_shuffle(sheet):
    plan = _plan(feat.nucleotide_composition(sheet))
    assert _keyed_exchanges(plan) == 0
    assert "received_at" not in _read_schema(plan)


def test_fold_metrics_shuffle_twice(spark, sample_dir):
    preds = read_table(spark, sample_dir, "model_predictions")
    plan = _plan(runlogs.fold_regression_metrics(preds))
    assert plan.count("Exchange") <= 2


def test_rank_correlation_deals_out_stored_rows_once(spark, sample_dir):
    preds = read_table(spark, sample_dir, "model_predictions")
    plan = _plan(runlogs.spearman_correlation(preds))
    assert plan.count("Exchange") == 1 and "Join" not in plan
