"""How far delivered files' sensor values are from those stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.ranking import running_total
from tagwatch.schema import FEATURES

#: All features but the time, whose values depend on a recording's length.
SENSOR_FEATURES = [f for f in FEATURES if f != "time_s"]


def delivery_drift(delivered: DataFrame, examples: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov distance of every delivered file from its room's stored examples.

    ``delivered`` has file_name, room and the features, ``examples`` room and the
    features.  Returns file_name, room, feature, readings (of the file) and
    distance: the largest difference, over all values v, between the shares of
    values up to v in the file and in the room; null without stored examples.

    Both sides are counted per distinct value first.  The shares can only differ
    most at one of the file's values, or just below it.
    """
    own = _value_counts(delivered, ["file_name", "room"])
    room = _value_counts(examples, ["room"])
    # Every count is above 0; asking for it lets both uses of the file's counts read one shuffle.
    wanted = own.where("n > 0").select("room", "feature", "value", F.lit(0).cast("long").alias("n"))
    at_value = room.unionByName(wanted).groupBy("room", "feature", "value").agg(F.sum("n").alias("n"))
    own, at_value = _so_far(own, ["file_name", "room", "feature"]), _so_far(at_value, ["room", "feature"])
    at_value = at_value.select("room", "feature", "value", *(F.col(c).alias(f"room_{c}") for c in ("n", "so_far", "total")))
    # Whole counts take less room in a shuffle than shares, so these come after the join.
    share, below = (F.try_divide(c, F.col("total")) for c in (F.col("so_far"), F.col("so_far") - F.col("n")))
    room_share, room_below = (F.try_divide(c, F.col("room_total")) for c in (F.col("room_so_far"), F.col("room_so_far") - F.col("room_n")))
    apart = F.greatest(F.abs(share - room_share), F.abs(below - room_below))
    found = own.join(at_value, ["room", "feature", "value"]).groupBy("file_name", "room", "feature")
    found = found.agg(F.sum("n").alias("readings"), F.max(apart).alias("distance"))
    name = F.get(F.array(*map(F.lit, SENSOR_FEATURES)), F.col("feature"))
    return found.select("file_name", "room", name.alias("feature"), "readings", "distance")


def _value_counts(rows: DataFrame, group: list[str]) -> DataFrame:
    """How often each value of each feature occurs in a group; rows without a group are left out.

    ``feature`` is its place in ``SENSOR_FEATURES``, which is shorter than its name.
    """
    for key in group:
        rows = rows.where(F.col(key).isNotNull())
    values = F.array(*(F.struct(F.lit(i).alias("feature"), F.col(f).cast("double").alias("value")) for i, f in enumerate(SENSOR_FEATURES)))
    return rows.select(*group, F.inline(values)).groupBy(*group, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def _so_far(counts: DataFrame, group: list[str]) -> DataFrame:
    """How many of a group's values are up to each value, and how many there are in all."""
    return running_total(counts, group, "value", F.floor(F.col("value") * 16), "n", "so_far", "total")
