"""Reading the stored Parquet tables of a dataset folder, and writing tables to the work folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tagwatch.session import new_output_dir

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown, so later selects and
    filters reach the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a fresh folder under the work folder; returns the path."""
    path = new_output_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("%s written to %s", name, path)
    return path


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table read back, columns in the same order."""
    path = write_table(df, name, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
