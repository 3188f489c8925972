"""From raw documents to token ids for training.

``STAGES`` lists the steps in order. Each takes the documents that the step
before kept and returns them in the same form; the last returns token ids.
``run`` applies all of them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.llm import queries
from riboframe.llm.mixing import fit_mixture, mix
from riboframe.llm.near_duplicates import near_duplicates
from riboframe.llm.secrets import redact_secrets
from riboframe.llm.segmentation import default_model_path, load_model, sample_segmentations
from riboframe.llm.tables import saved
from riboframe.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.3
SIMILAR = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are likely toxic."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, weights, least=TOXIC).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs, percent=SIMILAR).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat good documents until they hold their share of the tokens; none is dropped."""
    mixture, _ = fit_mixture(docs, queries.quality_labels(spark, data_dir), queries.QUALITY_SHARES, bounds=(1.0, float("inf")))
    return mix(docs, mixture)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    found = sample_segmentations(docs, load_model(default_model_path()))
    return found.select("row.doc_id", "samples")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_quality),
    ("segmentation", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
