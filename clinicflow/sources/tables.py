"""Reading clinic tables with their declared schemas, and writing new snapshots.

Every table lives in ``<base_dir>/<name>.parquet``. Reads use the declared schema, so column pruning and filter
pushdown reach the Parquet scan, and a column absent from an older file reads as NULL (``conform`` then
applies the declared default).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.schemas import COPIED_BY_ID, DEFAULTS, SCHEMAS, struct_type


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(struct_type(name)).parquet(table_path(base_dir, name))


def conform(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a file of any older version of table ``name`` into the declared schema.

    Columns present in the file are cast to their declared type; absent ones take the declared default, else
    NULL. Only the file footer is read to learn which columns exist."""
    declared = struct_type(name)
    present = set(spark.read.parquet(path).schema.fieldNames())
    raw = spark.read.parquet(path)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Drop exact repeated rows.

    In the tables whose rows may repeat (``COPIED_BY_ID``), rows equal in id are whole copies, so one row is
    kept per id: the grouping key is one number, where grouping on every column would hash and compare the
    long free-text columns too. Other tables are deduplicated on every column."""
    if name in COPIED_BY_ID and "id" in df.columns:
        return df.dropDuplicates(["id"])
    return df.dropDuplicates()


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).agendamentos``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new snapshot folder. Callers pass a fresh path, so the table being read is never overwritten;
    the folder appears only after Spark's commit protocol has finished it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write the new version of several tables under ``root``, a new folder."""
    for name, rows in tables.items():
        write_table(rows, f"{root}/{name}.parquet")
