"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate.  The number comes from a hash of the
document, so a rerun gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.storage import stored

#: Up to so many 8-byte steps of all sources are sent to every executor; more are joined by a shuffle.
BROADCAST_STEPS = 1_000_000


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) from a hash of the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5, volume: float = 1.0) -> DataFrame:
    """Each source's mean number of repetitions per document: source, chars, rate.

    A source's target share of all characters is its entry in ``weights``
    (sources without one get none), or by default proportional to its number
    of characters to the ``power``: below 1, small sources gain.  The mixture
    has about ``volume`` times the characters of ``docs``.
    """
    chars = F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars")
    sources = stored(docs.groupBy("source").agg(chars), "source-sizes")
    weight = F.pow("chars", F.lit(power))
    if weights is not None:
        named = [F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    sources = sources.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = sources.agg(F.sum("weight").alias("all_weights"), F.sum("chars").alias("all_chars"))
    rate = F.try_divide("weight", "all_weights") * volume * F.try_divide("all_chars", "chars")
    return sources.crossJoin(F.broadcast(total)).select("source", "chars", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Each source's Poisson distribution: source, least and steps, for rates above 0.

    ``steps`` are the cumulative probabilities of least, least + 1, ...  They cover
    12 standard deviations around the rate, so their number grows with its root.
    """
    rate, k = F.col("rate"), F.col("k")
    reach = 12 * F.sqrt(rate) + 20
    counts = F.sequence(F.greatest(F.floor(rate - reach), F.lit(0)), F.ceil(rate + reach))
    rows = rates.where(rate > 0).select("source", "rate", F.explode(counts).alias("k"))
    # Stirling's series; its error is below 1e-12 from 21 on.
    series = k * F.log(k) - k + F.log(2 * math.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3))) + 1 / (1260 * F.pow(k, F.lit(5)))
    log_factorial = F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20)).cast("int")))).otherwise(series)
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    step = F.sum(F.exp(k * F.log(rate) - rate - log_factorial)).over(so_far)
    steps = rows.select("source", "k", step.alias("step")).groupBy("source")
    return steps.agg(F.min("k").alias("least"), F.array_sort(F.collect_list("step")).alias("steps"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5, volume: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` repeated to the target weights of its sources, in random order.

    Columns are unchanged; a document appears as often as its draw says, which
    may be never.  A null source is a source of its own.  Documents of a source
    without any characters, or without weight, do not appear.  Rows that repeat
    a doc_id have the same draw.  The order within and across partitions is a
    hash order of the copies.
    """
    rates = stored(poisson_steps(repetition_rates(docs, weights, power, volume)), "repetition-steps")
    if (rates.agg(F.sum(F.size("steps"))).first()[0] or 0) <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
    # The steps ascend, so the draw's number is how many of them it has passed.
    draw = uniform(seed, "doc.doc_id")
    passed = F.col("least") + F.size(F.filter("steps", lambda step: step <= draw))
    copies = drawn.select("doc", F.explode(F.when(passed > 0, F.sequence(F.lit(1), passed))).alias("copy"))
    placed = copies.select("doc", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
