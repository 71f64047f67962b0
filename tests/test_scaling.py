"""Min-max scaling: worked examples and agreement with Spark ML's scaler."""

from __future__ import annotations

import random

from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tagwatch.operators import features as FT
from tagwatch.plans.evaluation import scale_with
from tagwatch.schema import FEATURES


def _rows(spark, pairs, key="k"):
    data = []
    for i, (a, b) in enumerate(pairs):
        data.append((i, key, float(a), float(b), 1.0, 1.0, 1, 1.0, 1.0, 1.0, 3))
    return spark.createDataFrame(
        data,
        "id int, g string, time_s double, acc_frontal double, acc_vertical double, acc_lateral double, "
        "antenna_id int, rssi double, phase double, frequency double, activity int",
    )


def test_training_ranges_do_not_clip(spark):
    train = _rows(spark, [(0, 7), (10, 7)])
    test = _rows(spark, [(5, 7), (20, 9), (-5, 7)])
    rng = FT.ranges(train, ["g"])
    out = FT.apply_ranges(test, rng, ["g"]).orderBy("id").collect()
    got = [(r["time_s"], r["acc_frontal"]) for r in out]
    assert got == [(0.5, 0.5), (2.0, 0.5), (-0.5, 0.5)]
    assert all(r["antenna_id"] == 0.5 for r in out)


def test_per_split_ranges(spark):
    test = _rows(spark, [(5, 7), (20, 9), (-5, 7)])
    rng = FT.ranges(test, ["g"])
    out = FT.apply_ranges(test, rng, ["g"]).orderBy("id").collect()
    assert [(r["time_s"], r["acc_frontal"]) for r in out] == [(0.4, 0.0), (1.0, 1.0), (0.0, 0.0)]


def test_matches_spark_minmax_scaler_bit_for_bit(spark):
    rnd = random.Random(7)
    pairs = [(rnd.uniform(-3, 3), rnd.uniform(-70, -40)) for _ in range(500)]
    df = _rows(spark, pairs)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(
        df.select("id", "g", *[F.col(f).cast("double").alias(f) for f in FEATURES]))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    ml = {r["id"]: r["a"] for r in model.transform(vec).select("id", vector_to_array("s").alias("a")).collect()}
    stats = df.agg(*FT.range_aggregates()).collect()[0]
    rng = {f: (stats["min_" + f], stats["max_" + f]) for f in FEATURES}
    mine = {r["id"]: [r[f] for f in FEATURES] for r in scale_with(df, rng, ["id"]).collect()}
    assert mine == {k: list(v) for k, v in ml.items()}
