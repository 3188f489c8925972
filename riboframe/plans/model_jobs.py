"""Jobs that prepare design matrices and fit, cross-validate and compare models.

The basic design matrix (sixteen length and composition features plus both
log fold-change targets) is built from the sheet in one projection and
persisted once; splits, scaling and every fit read the persisted copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.functions.stats import pearson
from riboframe.operators import prepare, split
from riboframe.operators.prepare import BASIC_FEATURES, LOGFC_TARGETS
from riboframe.session import fresh_output_path, scratch_table_path, write_and_reload
from riboframe.sources.tables import read_table

MATRIX_COLUMNS = ["Name", *BASIC_FEATURES, *LOGFC_TARGETS]


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "te_transcripts")


def clean_model_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned basic matrix, persisted for the fitting jobs."""
    clean = prepare.clean_basic_matrix(_sheet(spark, data_dir)).select(*MATRIX_COLUMNS)
    return write_and_reload(clean, fresh_output_path(spark, "model_matrix/basic_clean"))


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic matrix with missing features filled by exact whole-table medians."""
    matrix = prepare.basic_matrix(_sheet(spark, data_dir)).select(*MATRIX_COLUMNS)
    return prepare.impute_median(matrix, BASIC_FEATURES)


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned basic matrix with features at zero mean and unit population sd."""
    clean = clean_model_matrix_job(spark, data_dir)
    return prepare.standardize(clean, BASIC_FEATURES)


def assign_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_model_matrix_job(spark, data_dir)
    return split.assign_folds(clean, k=5, seed=42).select("Name", "fold")


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_model_matrix_job(spark, data_dir)
    return split.holdout_split(clean, test_size=0.2, seed=42).select("Name", "is_test")


def tail_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_model_matrix_job(spark, data_dir).select("Name", *LOGFC_TARGETS)
    out = split.tail_split(clean, ["Name", *LOGFC_TARGETS], fraction=0.1)
    return out.select("Name", *LOGFC_TARGETS, "position", "is_validation")


def feature_target_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every basic feature with every target, ranked
    by absolute value within each target."""
    clean = clean_model_matrix_job(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in BASIC_FEATURES:
        for t in LOGFC_TARGETS:
            aggs.append(pearson(F.col(f), F.col(t)).alias(f"{f}__{t}"))
    row = clean.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(t).alias("target"),
                        F.col(f"{f}__{t}").alias("pearson"))
               for f in BASIC_FEATURES for t in LOGFC_TARGETS]
    long = row.select(F.col("n").cast("bigint").alias("n"), F.inline(F.array(*entries)))
    # 32 rows in total: a window over them is trivially small.
    from pyspark.sql import Window
    order = Window.partitionBy("target").orderBy(F.desc_nulls_last(F.abs("pearson")),
                                                 F.asc("feature"))
    return long.select("feature", "target", "n", "pearson",
                       F.row_number().over(order).cast("int").alias("abs_rank"))


# ---------------------------------------------------------------- linear models

def ridge_loo_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge per target on the standardised basic features, penalty chosen by
    exact leave-one-out R^2 over 50 log-spaced values; the coefficient table
    is persisted."""
    from riboframe.operators import models
    std = write_and_reload(standardize_features_job(spark, data_dir),
                           scratch_table_path(spark, "basic_standardized"))
    table = models.ridge_loo_table(std, BASIC_FEATURES, LOGFC_TARGETS)
    return write_and_reload(table, fresh_output_path(spark, "models/ridge_loo_coefficients"))


def elastic_net_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net per target on the standardised basic features; penalty and
    L1 ratio chosen by five-fold cross-validated MSE, then refitted on all rows."""
    from riboframe.operators import models
    std = write_and_reload(standardize_features_job(spark, data_dir),
                           scratch_table_path(spark, "basic_standardized"))
    return models.elastic_net_table(std, BASIC_FEATURES, LOGFC_TARGETS)


def _folded_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_model_matrix_job(spark, data_dir)
    folded = split.assign_folds(clean, k=5, seed=42)
    return write_and_reload(folded, scratch_table_path(spark, "basic_folds"))


def ridge_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the leave-one-out-tuned ridge on the basic
    features: one model per target and fold, scored on the held-out fold."""
    from riboframe.operators import models
    folded = _folded_matrix(spark, data_dir)
    return models.ridge_cross_validation(folded, BASIC_FEATURES, LOGFC_TARGETS)


def predict_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out-tuned ridge fitted on the 80 percent training rows of the
    cleaned basic matrix, scoring the 20 percent hold-out: Name, target,
    observed and predicted value."""
    from riboframe.operators import models
    clean = clean_model_matrix_job(spark, data_dir)
    marked = split.holdout_split(clean, 0.2, 42).withColumn(
        "fold", F.when(F.col("is_test"), F.lit(1)).otherwise(F.lit(0)))
    marked = write_and_reload(marked, scratch_table_path(spark, "basic_holdout"))
    fitted, _ = models.ridge_fold_models(marked, BASIC_FEATURES, LOGFC_TARGETS, "fold")
    # The model fitted without fold 1 (the hold-out) scores the hold-out rows.
    preds = models.linear_predictions(marked.filter("is_test"), BASIC_FEATURES, LOGFC_TARGETS,
                                      {k: m for k, m in fitted.items() if k == 1}, "fold")
    return preds.select("Name", "target", "y_true_test", "y_pred_test")
