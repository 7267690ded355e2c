"""Writers for the job outputs.

Every run of a job writes its table to a folder of its own and publishes it last,
so frames of earlier runs stay readable, and a run that stops midway changes
nothing. When no location is given, tables go under the session's warehouse
folder (``spark.sql.warehouse.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names the folder of the published run, inside a table's own folder.
CURRENT = "_current"


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where output table ``name`` is written: ``out_dir`` or the warehouse folder.

    On a cluster the warehouse folder must have been named: the one that Spark
    falls back to lies on each machine's own disk.
    """
    context = spark.sparkContext
    if not out_dir and not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError("name a folder that all machines share: pass an output folder or set spark.sql.warehouse.dir")
    base = out_dir or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder under ``path``, publish it and return it read back.

    With ``schema`` the frame is cast to that fixed layout first, so the stored
    table never depends on inferred types. Reading the written table back cuts
    the lineage: later steps start from the stored files, not a recomputation.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    run = f"run-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{run}")
    spark = df.sparkSession
    _publish(spark, path, run)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{run}")


def _publish(spark: SparkSession, path: str, run: str) -> None:
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("overwrite").text(f"{path}/{CURRENT}")


def published_folder(spark: SparkSession, path: str) -> str:
    """The folder that the last finished run filled under ``path``."""
    return f"{path}/{spark.read.text(f'{path}/{CURRENT}').first()[0]}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last finished run stored under ``path``."""
    return spark.read.parquet(published_folder(spark, path))


def write_files(files: DataFrame, path: str) -> str:
    """Write each row's ``content`` as UTF-8 to its own file ``name`` in its ``folder``; returns the folder above them.

    The tasks write their files themselves, to any storage that pyarrow knows by
    its address. A task that runs again replaces its files with equal ones, and the
    new folder under ``path`` is published when all are written.
    """
    spark, run = files.sparkSession, f"run-{uuid.uuid4().hex}"
    target = f"{path}/{run}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = target if "://" in target else f"file://{target.removeprefix('file:')}"
        system, base = FileSystem.from_uri(place)
        made = set()
        for batch in batches:
            for row in batch.to_pylist():
                folder = f"{base}/{row['folder']}"
                if folder not in made:
                    system.create_dir(folder)
                    made.add(folder)
                with system.open_output_stream(f"{folder}/{row['name']}") as out:
                    out.write(row["content"].encode())
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    files.select("folder", "name", "content").mapInArrow(write, "n long").agg(F.sum("n")).collect()
    _publish(spark, path, run)
    return target


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; when none is named, one under the warehouse folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(named or output_path(spark, "_checkpoints"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a result is read several times (model fitting, iterative
    joins): later reads start from the files, not from a recomputation, and a
    lost executor costs a re-read instead of the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
