"""Continuous extraction of qualified concept mentions from arriving notes.

Notes are de-duplicated on ``note_id`` by the stream's own state (a note
delivered twice, in one batch or in two, is annotated once), then each
micro-batch runs the same extraction as the batch job and appends its
mentions under ``batch=<id>``. A batch replayed after a restart overwrites
only its own folder, so rows already written are never rewritten or repeated.
The ids of all notes seen so far are kept in RocksDB on the executors' disks, so
memory doesn't grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysight.plans.notes import QUALIFIED_SCHEMA, qualified_mentions

BATCH_PREFIX = "batch="
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_mention_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mention table written so far, in the batch job's layout; empty before the first batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{BATCH_PREFIX}*")):
        return spark.createDataFrame([], QUALIFIED_SCHEMA)
    stored = spark.read.schema(QUALIFIED_SCHEMA).option("pathGlobFilter", "*.parquet")
    return stored.parquet(f"{table_dir.rstrip('/')}/{BATCH_PREFIX}*").select(
        *[f.name for f in QUALIFIED_SCHEMA.fields]
    )


def mention_stream(
    notes: DataFrame,
    patterns: dict[str, str],
    table_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the extraction stream from a streaming ``note`` frame and fixed concept patterns."""
    unique = notes.dropDuplicates(["note_id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        table = qualified_mentions(batch, patterns)
        out = table.select(*[F.col(f.name).cast(f.dataType) for f in QUALIFIED_SCHEMA.fields])
        out.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id}")

    writer = (
        unique.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_location)
        .queryName("qualified_mentions")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = notes.sparkSession.conf
    others = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.set(STATE_PROVIDER, others)
