"""Which lines a redelivered file removed and added.

Lines that occur exactly once in both deliveries are *anchors*, if they can be
kept in order.  Every other line is compared with the one at the same distance
from the anchor before it in the other delivery.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.operators.ranking import last_known, neighbour_pairs, rank_in_buckets
from tagwatch.sources.landing import distinct_lines
from tagwatch.sources.tables import stored

PAIR = ["file_name", "delivered_at"]


def delivery_changes(reading_lines: DataFrame, lines_per_bucket: int = 4096) -> DataFrame:
    """Changes of each delivery against the previous one of the same file name.

    Returns file_name, delivered_at, change ('removed' or 'added'), position (from
    1, in the earlier delivery for removed lines, else in the later) and line.
    Taking out the removed lines and putting the added ones at their positions
    gives the later delivery.  At least as many lines are kept as the longest
    series of once-only lines in the same order.

    Deliveries are cut into buckets of lines.  Only unmoved blocks of anchors, not
    lines, are ordered in one task per delivery.
    """
    by_time = Window.partitionBy("file_name").orderBy("delivered_at")
    pairs = reading_lines.select(*PAIR).distinct().withColumn("earlier", F.lag("delivered_at").over(by_time)).where("earlier is not null")
    sides = F.array(F.struct(F.col("earlier").alias("of"), F.lit("removed").alias("change")), F.struct(F.col("delivered_at").alias("of"), F.lit("added").alias("change")))
    sides = pairs.select("*", F.inline(sides)).drop("earlier")

    def bucket(column: str):
        return F.floor(F.col(column) / lines_per_bucket)

    redelivered = distinct_lines(reading_lines.join(pairs.select("file_name").distinct(), "file_name", "left_semi"))
    placed = rank_in_buckets(redelivered, PAIR, ["line_no"], bucket("line_no"), "position").withColumnRenamed("delivered_at", "of")
    lines = stored(placed.join(sides, ["file_name", "of"]).select(*PAIR, "change", "position", "line"), "compared_lines")

    anchors = _anchors(lines, bucket)
    own = F.array(*(F.struct(F.lit(change).alias("change"), F.col(place).alias("position"), F.struct("removed", F.col(place).alias("own")).alias("anchor")) for change, place in (("removed", "removed"), ("added", "added"))))
    lines = lines.join(anchors.select(*PAIR, F.inline(own)), [*PAIR, "change", "position"], "left")
    lines = last_known(lines, [*PAIR, "change"], ["position"], bucket("position"), "anchor", "before")
    anchor, distance = F.coalesce("before.removed", F.lit(0)), F.col("position") - F.coalesce("before.own", F.lit(0))
    across = lines.groupBy(*PAIR, anchor.alias("anchor"), distance.alias("distance")).agg(
        F.collect_list(F.struct("change", "position", "line")).alias("lines"), F.min("line").alias("least"), F.max("line").alias("most")
    )
    return across.where("size(lines) = 1 or least != most").select(*PAIR, F.inline("lines"))


def _anchors(lines: DataFrame, bucket) -> DataFrame:
    """Positions (removed, added) of once-only lines that stand in the same order in both deliveries."""
    once = lines.groupBy(*PAIR, "line").agg(F.count(F.lit(1)).alias("n"), *(F.max(F.when(F.col("change") == c, F.col("position"))).alias(c) for c in ("removed", "added")))
    once = once.where("n = 2 and removed is not null and added is not null").select(*PAIR, "removed", "added")
    once = rank_in_buckets(once, PAIR, ["removed"], bucket("removed"), "place")
    once = rank_in_buckets(once, PAIR, ["added"], bucket("added"), "new_place")
    once = neighbour_pairs(once, PAIR, ["place"], bucket("place"), ["new_place"])
    goes_on = F.col("has_prev") & (F.col("new_place") == F.col("prev_new_place") + 1)
    once = once.withColumn("begins", F.when(~goes_on, F.col("place")))
    once = last_known(once, PAIR, ["place"], bucket("place"), "begins", "block")
    blocks = once.groupBy(*PAIR, "block").agg(F.min("new_place").alias("new_place"), F.count(F.lit(1)).alias("lines"))
    kept = blocks.groupBy(*PAIR).applyInPandas(_in_order, "file_name string, delivered_at timestamp_ntz, block long")
    return once.join(kept, [*PAIR, "block"]).select(*PAIR, "removed", "added")


def _in_order(blocks: pd.DataFrame) -> pd.DataFrame:
    """The blocks of a heaviest series whose places ascend in both deliveries."""
    blocks = blocks.sort_values("block").reset_index(drop=True)
    # Series that no other beats in both end and weight: their ends, weights and last blocks, ascending.
    ends: list[int] = []
    weights: list[int] = []
    lasts: list[int] = []
    previous = []
    for number, (place, lines) in enumerate(zip(blocks["new_place"], blocks["lines"])):
        at = bisect_left(ends, place)
        previous.append(lasts[at - 1] if at else -1)
        weight = lines + (weights[at - 1] if at else 0)
        until = at
        while until < len(ends) and weights[until] <= weight:
            until += 1
        ends[at:until], weights[at:until], lasts[at:until] = [place], [weight], [number]
    series, number = [], lasts[-1]
    while number >= 0:
        series.append(number)
        number = previous[number]
    return blocks.loc[series[::-1], [*PAIR, "block"]]
