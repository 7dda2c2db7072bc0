"""Change flags kept current on a stream of history rows.

``lag`` over a window is not available on streams, so each element id keeps
its last watched values in Spark's state store: the nine values and the
(version, n_name) they belong to.  A new version is compared with the state
and becomes the state; a version ordering at or below the state is late: it
is emitted with ``late`` true and zero flags and leaves the state alone, for
the batch job to settle.  Repeated arrivals of a known version are dropped
before that by streaming deduplication on (n_name, id, version), whose state
is keyed by the version itself, so no element's state grows with its number
of versions.

A micro-batch takes many landed files.  Rows are still handled file by file in
``file_seq`` order, so results are those of a stream that reads one at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from roadedits.functions.tags import FLAG_COLUMNS, VALUE_COLUMNS, has_watched_tag, tag_value_columns
from roadedits.schemas import HISTORY_KEY

OUTPUT_COLUMNS = ["n_name", "id", "version", "file_seq", "late", *FLAG_COLUMNS]
OUTPUT_SCHEMA = ("n_name string, id long, version int, file_seq long, late boolean, "
                 + ", ".join(f"{c} int" for c in FLAG_COLUMNS))
VALUES = ", ".join(f"{c} string" for c in VALUE_COLUMNS)
# Landed files that one micro-batch reads at most; each holds the edits of a minute.
FILES_PER_BATCH = 5000
# State of this kind is kept by RocksDB only.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def flags(values: tuple, before: tuple | None) -> tuple[int, ...]:
    """Which of the values are set and differ from those of the version before."""
    return tuple(int(value is not None and (before is None or value != before[k])) for k, value in enumerate(values))


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows with one key, the row of the smallest file_seq."""
    parts = list(batches)
    if parts:
        rows = pa.Table.from_batches(parts).sort_by("file_seq")
        places = rows.select(HISTORY_KEY).append_column("at", pa.array(np.arange(len(rows))))
        yield from rows.take(places.group_by(HISTORY_KEY).aggregate([("at", "min")])["at_min"]).to_batches()


def first_arrivals(history_stream: DataFrame) -> DataFrame:
    """The first arrival of every version, if it has a watched tag, with the nine watched values.

    Of the files in one micro-batch, that with the smallest ``file_seq`` came first.
    """
    # functions go to the Python workers by value, so they need not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = history_stream.select(*HISTORY_KEY, "file_seq", has_watched_tag("tags").alias("watched"), *tag_value_columns("tags"))
    return (rows.repartition(*HISTORY_KEY).mapInArrow(_earliest, rows.schema).dropDuplicates(HISTORY_KEY)
            .where("watched").drop("watched"))


class LastValues(StatefulProcessor):
    """Flags new versions of one element against its last values, and marks late ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", f"version int, n_name string, {VALUES}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        held = self.last.get()
        last, values = (tuple(held[:2]), tuple(held[2:])) if held else (None, None)
        flagged = Row(*OUTPUT_COLUMNS)
        for row in sorted(rows, key=lambda row: (row.file_seq, row.version, row.n_name)):
            place, new = (row.version, row.n_name), tuple(row[name] for name in VALUE_COLUMNS)
            late = last is not None and place <= last
            yield flagged(row.n_name, key[0], row.version, row.file_seq, late, *([0] * len(new) if late else flags(new, values)))
            if not late:
                last, values = place, new
        self.last.update((*last, *values))


def stream_change_flags(history_stream: DataFrame) -> DataFrame:
    """Streaming change flags of watched rows, grouped by element id with state."""
    return first_arrivals(history_stream).groupBy("id").transformWithState(
        LastValues(), outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None")


def landed_history(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    """History Parquet files as a stream, in the order of their times."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir)


def start_appending(rows: DataFrame, out_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Append a stream with element state to a Parquet table; one that was stopped goes on where its checkpoint ends."""
    writer: DataStreamWriter = (rows.writeStream.format("parquet").option("path", out_path)
                                .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def start_flag_stream(spark: SparkSession, source_dir: str, schema, out_path: str, checkpoint_path: str,
                      available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Read history Parquet files from ``source_dir`` as a stream and append flags to ``out_path``."""
    source = landed_history(spark, source_dir, schema, files_per_batch)
    return start_appending(stream_change_flags(source), out_path, checkpoint_path, available_now)
