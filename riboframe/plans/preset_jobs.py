"""Jobs on the features of every preset: model reports, predictions for unmeasured transcripts
and features that repeat one another. All read one packed table of the cleaned sheet."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riboframe.functions.stats import regression_aggregates
from riboframe.operators import features as feat
from riboframe.operators import split
from riboframe.operators.ingest import latest_transcripts, validity
from riboframe.operators.models import elastic_net_nested_cv
from riboframe.operators.packed import FEATURES, features_as_bytes, matrix, named_features, packed_features, positions
from riboframe.operators.prepare import LOGFC_TARGETS, basic_lengths, clean_rows, target_columns
from riboframe.operators.preset_ridge import RidgeModel, fit_ridge, held_out_predictions
from riboframe.operators.presets import preset_features
from riboframe.operators.profile import responder_profile
from riboframe.operators.redundancy import redundant_features
from riboframe.session import fresh_output_path, scratch_table_path, write_and_reload
from riboframe.sources.tables import read_table
from riboframe.sources.transcripts import TRANSCRIPT_COLUMNS, with_region_bounds

LINEAR_PRESETS = ["basic", "basic_no5", "elongation", "elongation_dicodon", "morefreq", "full"]
NARROW_PRESETS = LINEAR_PRESETS[:4]
FOLDS = 5
ENERGIES = ("min_dg_5p60", "min_dg_startCentered60")


def folded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that linear models take, with region bounds and folds."""
    rows = clean_rows(read_table(spark, data_dir, "te_transcripts")).select(*TRANSCRIPT_COLUMNS)
    return with_region_bounds(split.assign_folds(rows, k=FOLDS, seed=42))


def packed_matrix(spark: SparkSession, data_dir: str, energies: bool = True, by_fold: bool = True) -> DataFrame:
    """Name, fold, both targets and all features of the rows that linear models take.

    With ``by_fold`` each file holds one fold, so that tasks which sum products by fold have few sums
    to hand on. Work on all rows alike does without, which saves sorting the wide rows.
    """
    packed = features_as_bytes(packed_features(folded_rows(spark, data_dir), ["Name", "fold", *target_columns("logFC")], energies))
    return write_and_reload(packed, scratch_table_path(spark, "packed_matrix"), partition_by=["fold"] if by_fold else None)


def coefficient_table(spark: SparkSession, presets: dict[str, list[str]], targets: list[str],
                      models: dict[tuple[str, int], RidgeModel]) -> DataFrame:
    """Coefficients on standardised features, with the training standard deviation."""
    parts = [pd.DataFrame({"preset": preset, "target": target, "fold": fold, "feature": presets[preset],
                           "coef": model.coef[:, j], "feature_std": model.scale})
             for (preset, fold), model in models.items() for j, target in enumerate(targets)]
    schema = "preset string, target string, fold int, feature string, coef double, feature_std double"
    return spark.createDataFrame(pd.concat(parts) if parts else [], schema)


def ridge_preset_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated ridge on every preset and both targets, side by side.

    Writes the metrics of every fold, the importance of every feature (fold mean of coefficient
    times training standard deviation) and the ten most important ones next to the report.
    """
    presets = {p: preset_features(p) for p in LINEAR_PRESETS}
    rows = packed_matrix(spark, data_dir)
    models = fit_ridge(rows, presets, LOGFC_TARGETS, list(range(1, FOLDS + 1)))
    predictions = write_and_reload(held_out_predictions(rows, presets, LOGFC_TARGETS, models),
                                   scratch_table_path(spark, "preset_predictions"))
    chosen = [(preset, target, fold, float(model.alpha[j])) for (preset, fold), model in models.items()
              for j, target in enumerate(LOGFC_TARGETS)]
    chosen = spark.createDataFrame(chosen, "preset string, target string, fold int, alpha double")
    key = ["preset", "target"]
    folds = predictions.where("y_pred_test is not null").groupBy(*key, "fold").agg(*regression_aggregates())
    folds = write_and_reload(folds.join(chosen, [*key, "fold"]).select(*key, "fold", "n", "r2", "rmse", "pearson", "alpha"),
                             fresh_output_path(spark, "models/ridge_preset_folds"))

    coefficients = coefficient_table(spark, presets, LOGFC_TARGETS, models)
    importance = write_and_reload(
        coefficients.groupBy(*key, "feature").agg(F.avg(F.col("coef") * F.col("feature_std")).alias("importance")),
        fresh_output_path(spark, "models/ridge_preset_importance"))
    order = Window.partitionBy(*key).orderBy(F.desc(F.abs("importance")), "feature")
    top = importance.withColumn("rank", F.row_number().over(order)).where("rank <= 10").withColumn(
        "direction", F.when(F.col("importance") > 0, "positive").otherwise("negative"))
    write_and_reload(top, fresh_output_path(spark, "models/ridge_preset_top_features"))

    listed = spark.createDataFrame([(p, t, len(f)) for p, f in presets.items() for t in LOGFC_TARGETS],
                                   "preset string, target string, n_features int")
    truth = F.col("y_true_test")
    spread = F.when(F.min(truth) == F.max(truth), F.lit(0.0)).otherwise(F.stddev_pop(truth))
    totals = predictions.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"), spread.alias("null_rmse"))
    fits = folds.groupBy(*key).agg(
        *[f(c).alias(f"{n}_{c}") for c in ("r2", "pearson", "rmse") for n, f in (("mean", F.avg), ("sd", F.stddev_samp))],
        F.avg("alpha").alias("mean_alpha"), F.min("alpha").alias("min_alpha"), F.max("alpha").alias("max_alpha"))
    reduction = F.when(F.col("null_rmse") > 0, 100 * (1 - F.col("mean_rmse") / F.col("null_rmse")))
    return listed.join(totals, key, "left").join(fits, key, "left").select(
        *key, "n_features", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "mean_r2", "sd_r2", "mean_pearson",
        "sd_pearson", "mean_rmse", "sd_rmse", "mean_alpha", "min_alpha", "max_alpha", "null_rmse", reduction.alias("reduction_pct"))


def elastic_net_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested cross-validation of the elastic net on every preset without word frequencies.

    Folds are those of the ridge report; inside each, five further folds choose the penalty and the
    L1 ratio. The coefficients of every fold are written next to the metrics.
    """
    presets = {p: preset_features(p) for p in NARROW_PRESETS}
    features = list(dict.fromkeys(f for fs in presets.values() for f in fs))
    rows = named_features(folded_rows(spark, data_dir), ["Name", "fold", *target_columns("logFC")], features)
    rows = write_and_reload(rows, scratch_table_path(spark, "named_features"))
    nested = write_and_reload(split.assign_folds(rows, k=FOLDS, seed=42, salt="inner", out="inner_fold"),
                              scratch_table_path(spark, "nested_folds"))
    metrics, coefficients = [], []
    for preset, features in presets.items():
        # Written first: plans of many columns known to be non-null take very long to optimise.
        complete = write_and_reload(nested.dropna(subset=features), scratch_table_path(spark, "complete_rows"))
        found = elastic_net_nested_cv(complete, features, LOGFC_TARGETS, preset)
        metrics.append(found[0])
        coefficients.append(found[1])
    write_and_reload(reduce(DataFrame.unionByName, coefficients), fresh_output_path(spark, "models/elastic_net_cv_coefficients"))
    return write_and_reload(reduce(DataFrame.unionByName, metrics), fresh_output_path(spark, "models/elastic_net_cv_metrics"))


def part_of(feature: str) -> str:
    """The kind of feature that a prediction's parts are summed by."""
    if feature.startswith(("codon_", "aa_")):
        return "from_codons"
    if feature in preset_features("basic")[-4:]:
        return "from_lengths"
    return "from_composition" if feature.endswith("_pct") else "from_kmers"


PARTS = ["from_composition", "from_lengths", "from_codons", "from_kmers"]


def predict_unmeasured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted response of the latest records that lack a target, as the sum of a base value
    and what each kind of feature adds."""
    preset = {"morefreq": preset_features("morefreq")}
    schema = "Name string, target string, predicted double, base double, " + ", ".join(f"{p} double" for p in PARTS)
    rows = packed_matrix(spark, data_dir, energies=False, by_fold=False)
    model = fit_ridge(rows, preset, LOGFC_TARGETS, [0]).get(("morefreq", 0))
    if model is None:
        return spark.createDataFrame([], schema)
    columns = positions(preset["morefreq"])
    kinds = np.array([[part_of(f) == p for p in PARTS] for f in preset["morefreq"]], float)
    shared = spark.sparkContext.broadcast(vars(model))

    latest = latest_transcripts(read_table(spark, data_dir, "te_transcripts"))
    latest = latest.select("*", *target_columns("logFC")).where(validity(latest)).where(
        " or ".join(f"{t} is null" for t in LOGFC_TARGETS))
    missing = F.array(*[F.col(t).isNull() for t in LOGFC_TARGETS]).alias("missing")
    rows = features_as_bytes(packed_features(with_region_bounds(latest), ["Name", missing], energies=False))

    def predict(batches):
        fit = RidgeModel(**shared.value)
        for batch in batches:
            x = matrix(batch.column("features"), len(FEATURES))[:, columns]
            wanted = batch.column("missing").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(LOGFC_TARGETS))
            names, usable = batch.column("Name").to_pandas(), np.isfinite(x).all(1)
            for j, target in enumerate(LOGFC_TARGETS):
                rows = usable & wanted[:, j].astype(bool)
                parts = (fit.standardized(x[rows]) * fit.coef[:, j]) @ kinds
                yield pd.DataFrame({"Name": names[rows], "target": target, "predicted": fit.intercept[j] + parts.sum(1),
                                    "base": fit.intercept[j], **dict(zip(PARTS, parts.T))})

    def as_arrow(batches):
        import pyarrow as pa
        for frame in predict(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return rows.mapInArrow(as_arrow, schema)


def redundant_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all features nearly repeat another; folding energies are compared but never grouped."""
    return redundant_features(packed_matrix(spark, data_dir, by_fold=False), apart=ENERGIES)


def responder_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sequence features of transcripts in ten groups ordered by each response."""
    base = feat.with_dicodons(feat.with_letter_counts(clean_rows(read_table(spark, data_dir, "te_transcripts"))))
    scanned = F.col("u") < F.length("tx_sequence")
    columns = [*feat.composition_columns()[:12], *basic_lengths(), *feat.wobble_columns(),
               *[F.when(scanned, x).alias(n) for x, n in zip(feat.dicodon_columns(), ("dicodon_count", "dicodon_density"))]]
    rows = write_and_reload(base.select(*columns, *target_columns("logFC")), scratch_table_path(spark, "profile"))
    features = [c for c in rows.columns if c not in LOGFC_TARGETS]
    return responder_profile(rows, features, LOGFC_TARGETS)
