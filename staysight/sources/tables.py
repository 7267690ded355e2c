"""Readers for the warehouse tables.

A warehouse is a folder (local, HDFS or object store) holding one Parquet
dataset per table, named ``<table>.parquet``. Every read declares its schema,
so Parquet column pruning and filter pushdown apply and types never drift.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from staysight.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the partitions that the setting ``spark.staysight.text.partitions`` asks for.

    Text annotation is CPU-bound per row; a table stored in one small file
    would otherwise be annotated by a single task. Without the setting the
    table keeps the splits of its files.
    """
    partitions = df.sparkSession.conf.get("spark.staysight.text.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def read_csv_table(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """Read an exported CSV extract of table ``name`` with its declared schema.

    Claims extracts often arrive as delimited text; the declared schema replaces
    schema inference, which would need a full extra pass over the files.
    """
    return (
        spark.read.schema(schemas.TABLES[name])
        .option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def bind_notes(spark: SparkSession, data: DataFrame | pd.DataFrame) -> DataFrame:
    """Accept notes as a Spark or pandas frame and return them in the note layout.

    Missing optional columns become NULL; extra columns are dropped. The text
    column is ``note_text``.
    """
    if isinstance(data, pd.DataFrame):
        frame = data.copy()
        for field in schemas.NOTE.fields:
            if field.name not in frame.columns:
                frame[field.name] = None
        frame = frame[[f.name for f in schemas.NOTE.fields]]
        frame = frame.astype(object).where(frame.notna(), None)
        return spark.createDataFrame(frame, schema=schemas.NOTE)
    from pyspark.sql import functions as F

    cols = []
    for field in schemas.NOTE.fields:
        if field.name in data.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return data.select(*cols)
