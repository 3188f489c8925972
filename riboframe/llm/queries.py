"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.llm.mixing import fit_mixture
from riboframe.llm.near_duplicates import near_duplicates
from riboframe.llm.page_text import page_text
from riboframe.llm.repeated_passages import remove_repeated_passages
from riboframe.llm.secrets import find_secrets
from riboframe.llm.segmentation import default_model_path, load_model, sample_segmentations
from riboframe.llm.token_alignment import align_tokens
from riboframe.llm.toxicity import fit_toxicity, score_toxicity
from riboframe.llm.url_filter import judge_urls, page_links
from riboframe.llm.vector_duplicates import vector_near_duplicates
from riboframe.llm.vector_search import top_k
from riboframe.llm.warc_archive import archive_path, read_archives, write_archives
from riboframe.llm.whitening import fit_whitening, identity_error, whiten

QUALITY_SHARES = {"1": 0.9, "0": 0.1}
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
WHITENED_COMPONENTS = 32


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, across labels."""
    return vector_near_duplicates(_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring rows for every twentieth embedding."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), weights)
    return scored.select(F.col("row.doc_id").alias("doc_id"), "score", "sentences").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts, positions and a digest."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    base = joined(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(base, 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = page_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    path = archive_path(spark)
    write_archives(_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).withColumn(
        "intact", (F.col("record_type") == "revisit") | (F.sha2("payload", 256) == F.col("payload_digest")))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that occurred before, as counts and a digest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents, with their quality as the domain."""
    return _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("domain"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that give good documents nine tenths of all tokens."""
    mixture, scored = fit_mixture(_table(spark, data_dir, "documents"), quality_labels(spark, data_dir), QUALITY_SHARES)
    return scored.select("doc_id", "n_tokens", "probability", mixture.rate(F.col("probability")).alias("rate"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    found = sample_segmentations(_table(spark, data_dir, "documents").select("doc_id", "text"), load_model(default_model_path()))
    return found.select("row.doc_id", "samples")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its own rule or those of its aliases."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.select("page_id", "url"), rules, page_links(pages))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens of two vocabularies, aligned and compared with the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"),
                         os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, scaled to unit variance."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    fit = fit_whitening(vectors, WHITENED_COMPONENTS)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(vectors, fit)
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    scatter = F.aggregate(F.zip_with("vector", sums, lambda x, s: x * fit.n - s), F.lit(0).cast("long"), lambda a, d: a + d * d)
    rows = whiten(vectors, fit).select("vec_id", scatter.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in fit.explained])
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                       "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
