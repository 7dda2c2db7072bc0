"""Continuous ingest of diff files as they land in a folder.

The file source remembers, in the checkpoint, which files it has read, so a
restart resumes where the last committed batch ended.  Each micro-batch
runs the batch ingest (first writer wins, anti join against the history,
ledger marked after the append); a replayed batch therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadedits.plans.ingest import ingest_files
from roadedits.sources.osc import file_seq_from_path


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of (file_seq, path, body), one row per landed ``.osc`` / ``.osc.gz`` file."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.load(landing_dir)
    return raw.select(file_seq_from_path(F.col("_metadata.file_path")).alias("file_seq"),
                      F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def start_osc_stream(spark: SparkSession, landing_dir: str, history_path: str, ledger_path: str,
                     checkpoint_path: str, available_now: bool = False,
                     files_per_batch: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream; progress lives in ``checkpoint_path``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                ingest_files(batch, history_path, ledger_path)
        finally:
            batch.unpersist()

    writer = (landed_files(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
