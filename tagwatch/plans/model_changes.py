"""Deciding whether a change to the recognition model is worth it, on files or trials held out."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.keyhash import unit_hash
from tagwatch.functions.names import name_room
from tagwatch.operators import metrics, models
from tagwatch.operators.movement import AXES, window_features
from tagwatch.operators.recognition import fit_room_trees
from tagwatch.operators.smoothing import smooth_activities
from tagwatch.plans import common, landing_jobs
from tagwatch.plans import evaluation as E
from tagwatch.schema import FEATURES
from tagwatch.session import new_output_dir
from tagwatch.sources import landing as L
from tagwatch.sources import readings as R

WINDOW_FEATURES = [f"{kind}_{axis}" for axis in AXES for kind in ("mean", "spread", "energy")]
HELD_OUT = 0.8


def context_evaluation(spark: SparkSession, tables_dir: str, fit_rows: int = E.FIT_ROWS) -> DataFrame:
    """How well room 1 trees recognise unseen trials without and with the seconds before each reading.

    method, test_examples, accuracy, f1: 'plain' knows the eight features of a
    reading, 'window' also mean, spread and energy of the last five seconds, and
    'smoothed' turns the predictions of 'window' into each trial's likeliest
    steady sequence.  Trees are fitted on at most ``fit_rows`` training examples.
    """
    readings = common.readings(spark, tables_dir)
    examples = R.examples(R.room_readings(readings, common.trials(spark, tables_dir))).where("room = 1")
    rows = examples.join(window_features(readings).drop("trial_id", "readings"), "reading_id")
    rows = E.persist(rows.select("reading_id", "trial_id", "line_no", *FEATURES, *WINDOW_FEATURES, "activity", (unit_hash(1, "trial_id") < HELD_OUT).alias("train")))
    try:
        train, test = rows.where("train"), rows.where("not train")
        _require_rows(train, test)
        keep = ["reading_id", "trial_id", "line_no", "activity"]
        plain, window = (_fit_tree(train, features, fit_rows).transform(test).select(*keep, F.col("prediction").cast("int")) for features in (FEATURES, FEATURES + WINDOW_FEATURES))
        recognised = common.stored(plain.withColumn("method", F.lit("plain")).unionByName(window.withColumn("method", F.lit("window"))), "recognised_tests")
    finally:
        rows.unpersist()
    window = recognised.where("method = 'window'")
    smoothed = smooth_activities(window.select("reading_id", "trial_id", "line_no", F.col("prediction").alias("activity"))).select("reading_id", F.col("smoothed").alias("prediction"))
    smoothed = window.drop("prediction").withColumn("method", F.lit("smoothed")).join(smoothed, "reading_id")
    return _scores(recognised.unionByName(smoothed), "method")


def _fit_tree(train: DataFrame, features: list[str], fit_rows: int):
    """A tree on the given features, scaled by their ranges over all training rows."""
    assembler = VectorAssembler(inputCols=features, outputCol="raw")
    scaler = MinMaxScaler(inputCol="raw", outputCol="features").fit(assembler.transform(train))
    sample = scaler.transform(assembler.transform(E.fit_sample(train, fit_rows))).select("features", models.label_column())
    return Pipeline(stages=[assembler, scaler, models.decision_tree().fit(sample)]).fit(train)


def refresh_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Merge new deliveries into the store, retrain room 1's tree, and save the better of the old and the new one.

    model ('current', 'new'), training_examples, test_examples, accuracy, f1, kept.
    Both are tested on the new store's rows of files held out from either; the
    current model stays unless the new one has a higher f1.  The kept tree is
    saved with its scaling ranges in the new folder ``model_dir``.
    """
    current = landing_jobs.store_rows(spark, tables_dir)
    delivered = L.ingested_readings(common.read_table(spark, tables_dir, "reading_lines"))
    stores = {"current": current, "new": landing_jobs.merge_deliveries(current, delivered)}
    rows = [store.select(F.lit(name).alias("model"), "file_name", *FEATURES, "activity") for name, store in stores.items()]
    room = rows[0].unionByName(rows[1]).withColumn("room", name_room(F.col("file_name"))).where("room = 1")
    room = E.persist(room.where(R.example_condition()).withColumn("train", unit_hash(1, "file_name") < HELD_OUT))
    try:
        test = room.where("not train and model = 'new'")
        training = {name: room.where(F.col("train") & (F.col("model") == name)) for name in stores}
        _require_rows(*training.values(), test)
        trees = {name: fit_room_trees(rows) for name, rows in training.items()}
        tested = [tree.recognise(test, ["activity", "room"]).withColumn("model", F.lit(name)) for name, tree in trees.items()]
        scores = {row["model"]: row for row in _scores(tested[0].unionByName(tested[1]), "model").collect()}
        kept = "new" if scores["new"]["f1"] > scores["current"]["f1"] else "current"
        trees[kept].save(model_dir or new_output_dir(spark, "activity_model"))
        report = [(name, training[name].count(), *scores[name][1:], name == kept) for name in stores]
    finally:
        room.unpersist()
    return spark.createDataFrame(report, "model string, training_examples long, test_examples long, accuracy double, f1 double, kept boolean")


def _require_rows(*sides: DataFrame) -> None:
    if any(side.isEmpty() for side in sides):
        raise ValueError("no examples to train on or none to test")


def _scores(recognised: DataFrame, key: str) -> DataFrame:
    found = metrics.scores(metrics.confusion(recognised, [key]), [key])
    return found.select(key, F.col("examples").alias("test_examples"), "accuracy", "f1")
