"""Jobs that pack, range, scale and profile the features of the examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import features as FT
from tagwatch.operators.splits import with_fold, with_holdout
from tagwatch.plans import common
from tagwatch.sources import readings as R
from tagwatch.schema import FEATURES, MEASUREMENT, ROOMS

# Percentiles reported by the quantile profile.
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reading_id, room, the eight features as an array, activity.

    Readings left out (missing or NaN feature or label) are counted per room
    and reason in the same pass, as observed metrics: the returned frame's
    ``exclusions`` attribute is a ``pyspark.sql.Observation`` whose ``get``
    gives the counts once the frame has been computed.
    """
    rr = common.room_readings(spark, tables_dir)
    exclusions = Observation("excluded_readings")
    reason = R.exclusion_reason()
    metrics = [
        F.count_if((F.col("room") == room) & (reason == why)).alias(f"room{room}_{why}")
        for room in ROOMS
        for why in R.EXCLUSION_REASONS
    ]
    out = FT.assemble(R.examples(rr.observe(exclusions, *metrics)))
    out.exclusions = exclusions
    return out


def filter_by_label(spark: SparkSession, tables_dir: str, classes: tuple[int, ...] = (4,)) -> DataFrame:
    """Examples whose activity is in ``classes`` (default: ambulating)."""
    ex = common.examples(spark, tables_dir)
    wanted = F.col("activity").isin(*classes) if classes else F.lit(False)
    return ex.where(wanted).select("reading_id", "room", "activity")


def feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and feature: min, max and number of examples."""
    return FT.ranges_long(common.examples(spark, tables_dir), ["room"])


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale each room's examples by the ranges of its holdout training rows."""
    ex = with_holdout(common.examples(spark, tables_dir), ["reading_id"])
    # Filtering by split before the ranges would deduplicate the readings log once more.
    training = [F.when(F.col("split") == "train", F.col(f)).alias(f) for f in FEATURES]
    rng = FT.ranges(ex.select("room", *training), ["room"]).where(f"min_{FEATURES[0]} is not null")
    scaled = FT.apply_ranges(ex.select("reading_id", "room", "split", *FEATURES, "activity"), rng, ["room"],
                             require=True)
    return scaled.select("reading_id", "room", "split", FT.scaled_array(), "activity")


def minmax_scale_per_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale the training and test rows of each room each by their own ranges.

    A room whose training or test side is empty fails the job, checked in the
    same pass from the range table (one row per room and side).
    """
    ex = with_holdout(common.examples(spark, tables_dir), ["reading_id"])
    rng = FT.ranges(ex, ["room", "split"])
    sides = rng.groupBy("room").agg(F.count(F.lit(1)).alias("_sides"))
    scaled = FT.apply_ranges(ex.select("reading_id", "room", "split", *FEATURES, "activity"), rng, ["room", "split"])
    checked = scaled.join(F.broadcast(sides), "room", "inner").withColumn(
        "_sides",
        F.when(F.col("_sides") < 2, F.raise_error(F.concat(F.lit("empty split in room "), F.col("room").cast("string")))),
    )
    return checked.select("reading_id", "room", "split", FT.scaled_array(), "activity")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input: scaled features renamed to ``features`` next to the label.

    The examples are scaled as in ``minmax_scale`` (training ranges of each
    room) and only the feature array and the label are kept, with the key.
    """
    scaled = minmax_scale(spark, tables_dir)
    return scaled.select("reading_id", "room", "split", F.col("scaled").alias("features"), "activity")


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each feature per room, in one pass."""
    return FT.approx_quantiles(common.examples(spark, tables_dir), ["room"], QUANTILES)


def approx_distinct_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (features, activity) tuples per room and the duplicate share."""
    return FT.approx_distinct_rows(common.examples(spark, tables_dir), ["room"], MEASUREMENT)


def class_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every feature per room and activity."""
    return FT.class_feature_profile(common.examples(spark, tables_dir), ["room", "activity"]).select(
        "room", "activity", "feature", "examples", "mean", "stddev"
    )


def kfold_scaled_sets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every round's training and test sides, each scaled by its own ranges.

    Ranges come from one aggregation per (room, fold); each round's side
    ranges are the minimum and maximum over its folds, a table of at most
    rooms x rounds x 2 rows.
    """
    ex = with_fold(common.examples(spark, tables_dir), ["reading_id"], k=k)
    per_fold = FT.ranges(ex, ["room", "fold"])
    sides = per_fold.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn(
        "side", F.when(F.col("fold") == F.col("round"), F.lit("test")).otherwise(F.lit("train"))
    )
    aggs = []
    for f in FEATURES:
        aggs += [F.min("min_" + f).alias("min_" + f), F.max("max_" + f).alias("max_" + f)]
    side_ranges = sides.groupBy("room", "round", "side").agg(*aggs)
    rows = ex.select("reading_id", "room", "fold", *FEATURES, "activity").withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    ).withColumn("side", F.when(F.col("fold") == F.col("round"), F.lit("test")).otherwise(F.lit("train")))
    scaled = FT.apply_ranges(rows, side_ranges, ["room", "round", "side"])
    return scaled.select(
        F.col("round").cast("int").alias("round"), "reading_id", "room", "side", FT.scaled_array(), "activity"
    )
