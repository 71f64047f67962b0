"""Jobs that choose a dataset, rebalance classes and store per-class outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators.balance import rebalance, rebalance_report
from tagwatch.plans import common
from tagwatch.plans.training import BALANCED_ROWS, DATASET_COLUMNS, check_dataset, dataset_rows
from tagwatch.schema import FEATURES, ROOMS
from tagwatch.session import new_output_dir


def rebalance_classes(spark: SparkSession, tables_dir: str, n_rows: int = BALANCED_ROWS) -> DataFrame:
    """Exactly ``n_rows`` rows per present class of each room: reading_id, copy, room, activity."""
    ex = common.examples(spark, tables_dir).select("reading_id", "room", "activity")
    return rebalance(ex, n_rows).select("reading_id", "copy", "room", "activity")


def select_dataset(spark: SparkSession, tables_dir: str, dataset: str = "-s1") -> DataFrame:
    """Labelled rows of one of the four datasets (-s1, -s2, -s1b, -s2b)."""
    check_dataset(dataset)
    return dataset_rows(common.examples(spark, tables_dir), dataset)


def write_classes(rows: DataFrame, path: str) -> None:
    """One output folder per class; every written row keeps its activity."""
    rows.withColumn("class", F.col("activity")).write.mode("errorifexists").partitionBy("class").parquet(path)


def read_classes(spark: SparkSession, path: str) -> DataFrame:
    """The per-class outputs read back, with the class each row was written to."""
    return spark.read.parquet(path)


def write_by_class(spark: SparkSession, tables_dir: str, dataset: str = "-s2b") -> DataFrame:
    """Store a dataset as one output per class and read back what was written."""
    path = new_output_dir(spark, "dataset_by_class")
    write_classes(select_dataset(spark, tables_dir, dataset), path)
    return read_classes(spark, path).select(
        F.col("class").cast("int").alias("class"), "reading_id", "copy", *FEATURES, "activity"
    )


def combine_class_files(spark: SparkSession, tables_dir: str, dataset: str = "-s2b") -> DataFrame:
    """Merge per-class outputs back into one stored dataset, duplicates kept."""
    per_class = new_output_dir(spark, "dataset_by_class")
    write_classes(select_dataset(spark, tables_dir, dataset), per_class)
    combined = read_classes(spark, per_class).select("reading_id", "copy", *FEATURES, "activity")
    return common.stored(combined, "dataset_combined")


def build_balanced_dataset(spark: SparkSession, tables_dir: str, n_rows: int = BALANCED_ROWS) -> DataFrame:
    """Rebalance both rooms, store per-class and combined outputs, report per class.

    The balanced rows are computed once and written twice: partitioned by
    room and class, and partitioned by room alone (one combined output per
    room).
    """
    ex = common.examples(spark, tables_dir).select("reading_id", "room", *FEATURES, "activity")
    balanced = rebalance(ex, n_rows).select(*DATASET_COLUMNS).where(F.col("room").isin(*ROOMS))
    by_class = new_output_dir(spark, "balanced_by_class")
    balanced.withColumn("class", F.col("activity")).write.mode("errorifexists").partitionBy("room", "class").parquet(
        by_class
    )
    stored = spark.read.parquet(by_class).drop("class")
    combined = new_output_dir(spark, "balanced_combined")
    stored.write.mode("errorifexists").partitionBy("room").parquet(combined)
    kept = spark.read.parquet(combined)
    return rebalance_report(ex, kept, n_rows)
