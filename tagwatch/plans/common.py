"""Loading the stored tables a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwatch.sources import readings as R
from tagwatch.sources.tables import read_table, stored, write_table

__all__ = ["examples", "read_table", "readings", "room_readings", "stored", "trials", "write_table"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading_id, earliest arrival."""
    return R.dedupe_readings(read_table(spark, tables_dir, "sensor_readings"))


def trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trials")


def room_readings(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return R.room_readings(readings(spark, tables_dir), trials(spark, tables_dir), extra)


def examples(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Deduplicated examples of rooms 1 and 2 (label 1 to 4, eight valid features)."""
    return R.examples(room_readings(spark, tables_dir, extra))
