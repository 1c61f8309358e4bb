"""Plain Parquet inputs and outputs (landing folders, exported tables)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import checkpoint_root


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export as Parquet, replacing the folder's earlier contents by default."""
    df.write.mode(mode).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before this one. Spark also plans
    what follows by the true size. The folder stays until its owner clears the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
