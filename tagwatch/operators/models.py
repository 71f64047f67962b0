"""The three classifiers, with their settings spelled out, and scoring helpers.

Labels are used as given (1 to 4), so every model has five classes, 0 to 4,
and class 0 never occurs.  The label column carries nominal metadata saying
so; a training set that happens to lack class 4 still yields five-class
models with the same output shape.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.schema import FEATURES, NUM_CLASSES

MODEL_NAMES = ["lr", "mlp", "dtree"]

# Layer sizes of the feed-forward network: 8 inputs, four hidden layers, 5 outputs.
MLP_LAYERS = [8, 50, 30, 8, 6, 5]


def logistic_regression(max_iter: int = 200) -> LogisticRegression:
    """Unregularised multinomial logistic regression with intercept."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        family="multinomial",
    )


def mlp(layers: list[int] | None = None, max_iter: int = 400) -> MultilayerPerceptronClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output, L-BFGS."""
    return MultilayerPerceptronClassifier(
        featuresCol="features",
        labelCol="label",
        layers=layers or MLP_LAYERS,
        maxIter=max_iter,
        tol=1e-6,
        seed=12,
        blockSize=128,
        solver="l-bfgs",
    )


def decision_tree(max_depth: int = 5) -> DecisionTreeClassifier:
    """One Gini tree over continuous features."""
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=32,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=12,
    )


def estimators() -> dict:
    return {"lr": logistic_regression(), "mlp": mlp(), "dtree": decision_tree()}


def label_column(name: str = "activity"):
    """The label as a double with nominal metadata for classes 0 to 4."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES, "name": "label"}}
    return F.col(name).cast("double").alias("label", metadata=meta)


def feature_vectors(df: DataFrame, keep: list[str], *more: Column) -> DataFrame:
    """Kept columns, any further ones, and the features as one vector."""
    doubles = [F.col(f).cast("double").alias(f) for f in FEATURES]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    return assembler.transform(df.select(*keep, *doubles, *more)).drop(*FEATURES)


def model_input(df: DataFrame, keep: list[str]) -> DataFrame:
    """Rows ready for Spark ML: kept columns, a feature vector and the label."""
    return feature_vectors(df, keep, label_column()).select(*keep, "features", "label")


def predictions(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Model outputs as plain columns: probability ARRAY<DOUBLE> and prediction INT."""
    return model.transform(rows).select(
        *keep,
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
