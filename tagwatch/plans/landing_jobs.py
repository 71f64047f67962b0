"""Jobs over the landing folder: scans, ingest, quarantine, inventory, upsert."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import asof, changes, drift
from tagwatch.plans import common
from tagwatch.schema import INGESTED_COLUMNS, MEASUREMENT, ROOMS
from tagwatch.session import new_output_dir
from tagwatch.sources import landing as L
from tagwatch.sources.storage import matching
from tagwatch.sources.tables import read_table

STORE_COLUMNS = ["source", "reading_id", "trial_id", "file_name", "line_no", *MEASUREMENT]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def ingest_trial_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the latest delivery of every accepted trial file.

    The readings are stored partitioned by room; invalid lines go to a
    quarantine table.  Each run writes fresh folders, so a rerun after a
    stop stores the same rows again and never appends to a half-written run.
    """
    parsed = L.parsed_lines(_lines(spark, tables_dir), accepted_only=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        common.write_table(L.rejected_lines(parsed), "quarantined_lines")
        stored = common.stored(L.typed_readings(parsed), "ingested_readings", partition_by=["room"])
    finally:
        parsed.unpersist()
    return stored.select(*INGESTED_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines of the latest delivery of each accepted file, with the reason."""
    return L.quarantined_lines(_lines(spark, tables_dir))


def delivery_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file name: deliveries, latest delivery, acceptance and line counts."""
    return L.delivery_inventory(_lines(spark, tables_dir))


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the latest delivery of every file, nine typed columns."""
    return L.scanned_lines(_lines(spark, tables_dir))


def scan_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of accepted files (names ending in M or F), all nine values as doubles c0..c8."""
    valid = L.valid_rows(L.parsed_lines(_lines(spark, tables_dir), accepted_only=True),
                         ["file_name", "line_no", *MEASUREMENT])
    return valid.select(
        "file_name", "line_no", *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(MEASUREMENT)]
    )


def store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings store: one row per reading with its trial's file name (null if unknown)."""
    names = common.trials(spark, tables_dir).select("trial_id", "file_name")
    return common.readings(spark, tables_dir).join(names, "trial_id", "left").select(
        F.lit("store").alias("source"), "reading_id", "trial_id", "file_name", "line_no", *MEASUREMENT
    )


def merge_deliveries(store: DataFrame, delivered: DataFrame) -> DataFrame:
    """Replace every stored row of a redelivered file name by the delivered rows.

    Store rows whose file_name equals a delivered name are dropped with an
    anti-join against the distinct delivered names; all other rows stay.
    Merging the result again with the same deliveries gives the same rows.
    """
    rows = delivered.select(
        F.lit("delivery").alias("source"),
        F.lit(None).cast("bigint").alias("reading_id"),
        F.lit(None).cast("bigint").alias("trial_id"),
        "file_name",
        "line_no",
        *MEASUREMENT,
    )
    names = delivered.select("file_name").distinct()
    kept = store.join(names, "file_name", "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(rows.select(*STORE_COLUMNS))


def upsert_readings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the latest delivered trial files into the readings store.

    ``store`` is the store's folder, by default a new one.  An empty store
    begins with the readings log.  Each merge reads the latest complete
    snapshot and writes the next, so a reader of the previous one is never
    disturbed, a merge that failed is ignored and nothing is deleted.
    """
    store = store or new_output_dir(spark, "readings_store")
    complete = [_snapshot_number(path) for path in matching(spark, f"{store}/snapshot=*/_SUCCESS")]
    begun = [_snapshot_number(path) for path in matching(spark, f"{store}/snapshot=*")]
    current = spark.read.parquet(f"{store}/snapshot={max(complete)}") if complete else store_rows(spark, tables_dir)
    merged = merge_deliveries(current, L.ingested_readings(_lines(spark, tables_dir)))
    target = f"{store}/snapshot={max(begun, default=-1) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*STORE_COLUMNS)


def match_lines_to_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of the latest deliveries with its file's stored reading current at its time."""
    return asof.match_lines_to_stored(L.ingested_readings(_lines(spark, tables_dir)), store_rows(spark, tables_dir))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each redelivery of a file removed and added."""
    return changes.delivery_changes(_lines(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each delivered trial file's sensor values are from its room's stored examples."""
    delivered = L.ingested_readings(_lines(spark, tables_dir)).where(F.col("room").isin(*ROOMS))
    return drift.delivery_drift(delivered, common.examples(spark, tables_dir))


def _snapshot_number(path: str) -> int:
    return int(path.rpartition("/snapshot=")[2].removesuffix("/_SUCCESS"))
