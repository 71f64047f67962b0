"""Small mergeable profiles of each room's days.

A profile holds exact counts and two sketches: one of the distinct acceleration
triples, one of the signal strengths' distribution.  Sketches of days merge into
that of any longer period, so its figures need no second look at the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.movement import finite
from tagwatch.operators.profiles import event_time

#: Distinct counts stay within 5 % (a standard error of 0.4 %).
DISTINCT_BITS = 16
#: Quantiles stay within 2 % of the ranks.
QUANTILE_SIZE = 800


def daily_profiles(room_readings: DataFrame) -> DataFrame:
    """One row per room and day: room, day, readings, measurements and rssi (sketches).

    ``room_readings`` are readings with room and started_at.  Readings without a
    finite time are left out, missing and NaN signal strengths from the rssi
    sketch, which is null if there are no others.
    """
    rows = room_readings.where(finite("time_s")).withColumn("day", event_time().cast("date"))
    accelerations = F.xxhash64("acc_frontal", "acc_vertical", "acc_lateral")
    known = F.when(~F.isnan("rssi"), F.col("rssi"))
    return rows.groupBy("room", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg(accelerations, DISTINCT_BITS).alias("measurements"),
        F.when(F.count(known) > 0, F.kll_sketch_agg_double(known, QUANTILE_SIZE)).alias("rssi"),
    )


def merge_profiles(profiles: DataFrame, period: Column) -> DataFrame:
    """One row per room and period: room, period, days, readings, measurements, rssi_median, rssi_p95.

    ``period`` is any expression of a profile's day.  Days and readings are exact.
    """
    merged = profiles.groupBy("room", period.alias("period")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("measurements")).alias("measurements"),
        F.when(F.count("rssi") > 0, F.kll_merge_agg_double("rssi", QUANTILE_SIZE)).alias("rssi"),
    )
    median, p95 = (F.when(F.col("rssi").isNotNull(), F.kll_sketch_get_quantile_double("rssi", F.lit(q))) for q in (0.5, 0.95))
    return merged.select("room", "period", "days", "readings", "measurements", median.alias("rssi_median"), p95.alias("rssi_p95"))
