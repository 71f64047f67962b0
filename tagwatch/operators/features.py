"""Feature packing, ranges, min-max scaling and feature profiles.

Ranges are computed with one grouped aggregation (partial aggregation on
every executor, so a hot room never lands in one task) and joined back to
the rows.  The range table has one row per group key (room, split, round),
a size fixed by the keys rather than by the data, so the join broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.schema import FEATURES


def feature_array(cols: list[str] | None = None) -> Column:
    """The features as an ARRAY<DOUBLE>, in feature order."""
    return F.array(*[F.col(c).cast("double") for c in (cols or FEATURES)])


def assemble(examples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Pack the eight features of each example, unchanged, next to its label."""
    keys = keys or ["reading_id", "room"]
    return examples.select(*keys, feature_array().alias("features"), "activity")


def range_aggregates(prefix_min: str = "min_", prefix_max: str = "max_") -> list[Column]:
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.min(x).alias(prefix_min + f), F.max(x).alias(prefix_max + f)]
    return aggs


def ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: min_<f> and max_<f> of every feature, and the row count."""
    return df.groupBy(*keys).agg(*range_aggregates(), F.count(F.lit(1)).alias("examples"))


def ranges_long(df: DataFrame, keys: list[str], distinct_key: str | None = None) -> DataFrame:
    """Ranges as one row per group and feature: feature, min_value, max_value, examples."""
    count = F.countDistinct(distinct_key) if distinct_key else F.count(F.lit(1))
    wide = df.groupBy(*keys).agg(*range_aggregates(), count.alias("examples"))
    stack = ", ".join(f"'{f}', min_{f}, max_{f}" for f in FEATURES)
    return wide.select(
        *keys,
        F.expr(f"stack({len(FEATURES)}, {stack}) as (feature, min_value, max_value)"),
        "examples",
    )


def scaled_value(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) * (1 / (max - min)); 0.5 for a feature constant over the fitted rows.

    Written in this form on purpose: it is what Spark ML's MinMaxScaler
    computes, bit for bit.
    """
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) * (F.lit(1.0) / (hi - lo)))


def scaled_columns(prefix: str = "") -> list[Column]:
    return [
        scaled_value(F.col(f).cast("double"), F.col("min_" + f), F.col("max_" + f)).alias(prefix + f)
        for f in FEATURES
    ]


def apply_ranges(df: DataFrame, range_table: DataFrame, on: list[str], require: bool = False) -> DataFrame:
    """Replace each feature by its scaled value using the range row of its group.

    The range table's size is bounded by its group keys, so it is broadcast.
    With ``require``, a row whose group has no range row fails the job with
    an error raised inside the same pass, instead of being dropped.
    """
    rng = range_table.select(*on, F.lit(True).alias("_fitted"),
                             *[F.col(f"{p}{f}") for f in FEATURES for p in ("min_", "max_")])
    joined = df.join(F.broadcast(rng), on, "left" if require else "inner")
    keep = [c for c in df.columns if c not in FEATURES]
    if require:
        missing = F.concat(F.lit("no rows to fit scaling ranges for "), F.to_json(F.struct(*[F.col(k) for k in on])))
        joined = joined.withColumn("_fitted", F.when(F.col("_fitted").isNull(), F.raise_error(missing)))
    return joined.select(*keep, *scaled_columns())


def scaled_array() -> Column:
    return feature_array().alias("scaled")


def approx_quantiles(df: DataFrame, keys: list[str], qs: list[float], accuracy: int = 100000,
                     rank_tolerance: float = 0.001) -> DataFrame:
    """Approximate percentiles per group and feature in one pass.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the pass is partially aggregated; its rank error is at most
    n / accuracy.  It returns the element at rank ceil(q * n), which can sit
    almost one rank above q * n; asking for q - 0.9 * tolerance instead keeps
    the answer's rank inside [(q - tolerance) n, (q + tolerance) n] for every
    group of more than 1 / (1.9 * tolerance) rows, about 530 for 0.001.
    """
    asked = F.array(*[F.lit(max(0.0, q - 0.9 * rank_tolerance)) for q in qs])
    q_arr = F.array(*[F.lit(q) for q in qs])
    wide = df.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(f).cast("double"), asked, accuracy).alias(f) for f in FEATURES]
    )
    stack = ", ".join(f"'{f}', {f}" for f in FEATURES)
    long = wide.select(*keys, F.expr(f"stack({len(FEATURES)}, {stack}) as (feature, values)"))
    return long.select(
        *keys,
        "feature",
        F.posexplode(F.arrays_zip(q_arr.alias("q"), F.col("values").alias("value"))).alias("pos", "qv"),
    ).select(*keys, "feature", F.col("qv.q").alias("q"), F.col("qv.value").alias("value"))


def approx_distinct_rows(df: DataFrame, keys: list[str], cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct value tuples per group, next to the exact count.

    Adding 0.0 turns -0.0 into 0.0 so that equal numbers hash equally.
    """
    tup = F.struct(*[(F.col(c) + F.lit(0.0)) if c not in ("antenna_id", "activity") else F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("examples"),
        F.approx_count_distinct(tup, rsd).alias("estimate"),
    )
    est = F.least(F.col("estimate").cast("double"), F.col("examples").cast("double"))
    return agg.select(
        *keys,
        "examples",
        est.alias("distinct_estimate"),
        (F.lit(1.0) - est / F.col("examples")).alias("duplicate_share_estimate"),
    )


def class_feature_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean and sample standard deviation of every feature per group."""
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias("mean_" + f), F.stddev_samp(x).alias("sd_" + f)]
    wide = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("examples"), *aggs)
    stack = ", ".join(f"'{f}', mean_{f}, sd_{f}" for f in FEATURES)
    return wide.select(*keys, F.expr(f"stack({len(FEATURES)}, {stack}) as (feature, mean, stddev)"), "examples")
