"""Streaming job: keep length features current per Name as records arrive.

The sheet is read as a file stream.  A streaming aggregation keeps, per
Name, the most recent record (``max`` over a struct led by the arrival time,
ties as in the batch view), so the result does not depend on arrival order.
The aggregation state lives in the checkpoint folder: a restarted query
resumes from the last committed micro-batch, without losing or re-counting
records.

Each micro-batch carries only the Names whose latest record changed. It is
written to a folder of its own, named by the batch id, so a batch that runs
again after a crash replaces exactly what it wrote before and touches nothing
else. Readers take, per Name, the row of the newest finished batch. Whenever the
number of batches has doubled, the batch also writes a full copy of the table,
from which readers start; all copies together stay in proportion to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.operators.features import length_columns
from riboframe.operators.ingest import RECENCY_ORDER
from riboframe.session import table_versions
from riboframe.sources.transcripts import LENGTH_COLUMNS, TRANSCRIPT_SCHEMA, apply_value_rules

FEATURE_COLUMNS = ["Name", "received_at", "tx_length", "utr5_fraction", "cds_fraction",
                   "utr3_fraction"]
FEATURE_SCHEMA = ("Name string, received_at timestamp, tx_length double, utr5_fraction double, "
                  "cds_fraction double, utr3_fraction double")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_lengths(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest record's lengths per Name."""
    clean = apply_value_rules(stream.select("Name", *RECENCY_ORDER, *LENGTH_COLUMNS))
    winner = F.max(F.struct(*[F.col(c) for c in RECENCY_ORDER + LENGTH_COLUMNS]))
    return clean.groupBy("Name").agg(winner.alias("_w"))


def to_features(latest: DataFrame) -> DataFrame:
    """Length features of the winning record; any missing length nulls all four."""
    w = {c: F.col(f"_w.{c}") for c in LENGTH_COLUMNS}
    complete = w["tx_length"].isNotNull()
    for c in LENGTH_COLUMNS[1:]:
        complete = complete & w[c].isNotNull()
    feats = length_columns(w["tx_length"], w["utr5_length"], w["cds_length"], w["utr3_length"])
    names = FEATURE_COLUMNS[2:]
    return latest.select("Name", F.col("_w.received_at").alias("received_at"),
                         *[F.when(complete, x).alias(n) for x, n in zip(feats, names)])


def read_features(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The feature table: one row per Name, from the newest finished batch that holds it.

    ``before`` leaves out that batch and later ones.
    """
    def finished(kind: str) -> list[int]:
        return [n for n in table_versions(spark, f"{table_path}/{kind}") if before is None or n < before]

    full = finished("full")[-1:]
    folders = [f"{table_path}/full/v={n}" for n in full]
    folders += [f"{table_path}/changes/v={n}" for n in finished("changes") if not full or n > full[0]]
    if not folders:
        return spark.createDataFrame([], FEATURE_SCHEMA)
    rows = spark.read.schema(f"{FEATURE_SCHEMA}, batch long").parquet(*folders)
    newest = F.max_by(F.struct(*FEATURE_COLUMNS[1:]), "batch").alias("newest")
    return rows.groupBy("Name").agg(newest).select("Name", "newest.*")


def upsert_batch(table_path: str):
    """A ``foreachBatch`` function that adds the changed Names to the table."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = F.lit(batch_id).cast("long").alias("batch")
        changes = f"{table_path}/changes/v={batch_id}"
        to_features(batch).select("*", number).write.mode("overwrite").parquet(changes)
        if batch_id & (batch_id + 1) == 0 and batch_id:  # 2, 4, 8, ... batches so far
            current = read_features(spark, table_path, before=batch_id)
            changed = spark.read.schema(FEATURE_SCHEMA).parquet(changes)
            kept = current.join(changed, current["Name"].eqNullSafe(changed["Name"]), "left_anti")
            (kept.unionByName(changed).select("*", number)
             .write.mode("overwrite").parquet(f"{table_path}/full/v={batch_id}"))

    return run


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: for a single file, its parent and name."""
    from riboframe.session import _fs_and_path
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def run_incremental_lengths(spark: SparkSession, source_path: str, table_path: str,
                            checkpoint_path: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the stream over everything available now, then return the table.

    ``source_path`` is a Parquet file or folder of the sheet; new files under
    it are picked up by later runs with the same ``checkpoint_path``.
    """
    # One state entry per Name: keep it in RocksDB (off-heap, spills to local
    # disk of the executor, snapshots to the checkpoint) unless the session
    # already chose a provider.
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(provider_key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(provider_key, ROCKSDB_PROVIDER)
    reader = (spark.readStream.schema(TRANSCRIPT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch))
    folder, name = _stream_folder(spark, source_path)
    if name is not None:
        # A single file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)
    query = (latest_lengths(stream).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(upsert_batch(table_path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_features(spark, table_path)


def incremental_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the project folder's sheet into a per-Name length feature table.

    Table and checkpoint live under the output folder, keyed by the source
    path, so separate sources never share state.
    """
    import hashlib

    from riboframe.session import output_path
    from riboframe.sources.tables import table_path

    source = table_path(data_dir, "te_transcripts")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return run_incremental_lengths(
        spark, source,
        output_path(spark, "streaming", f"length_features-{tag}", "table"),
        output_path(spark, "streaming", f"length_features-{tag}", "checkpoint"))
