"""Column names, types and fixed vocabularies of the sensor data model."""

from pyspark.sql import types as T

# The eight model features, in the order they are packed into a feature vector.
FEATURES = [
    "time_s",
    "acc_frontal",
    "acc_vertical",
    "acc_lateral",
    "antenna_id",
    "rssi",
    "phase",
    "frequency",
]

# Features stored as doubles (antenna_id is an integer and cannot be NaN).
DOUBLE_FEATURES = [f for f in FEATURES if f != "antenna_id"]

# Measurement columns of one reading: the features plus the activity label.
MEASUREMENT = FEATURES + ["activity"]

# Activity codes and their labels.
ACTIVITY_LABELS = {1: "sit on bed", 2: "sit on chair", 3: "lying", 4: "ambulating"}
ACTIVITIES = sorted(ACTIVITY_LABELS)

# Classifier outputs are indexed by the raw label, so class 0 exists but is unused.
NUM_CLASSES = max(ACTIVITIES) + 1

ROOMS = [1, 2]

# Trial file names: d<room digit>p<trial number><gender letter>, e.g. d1p07F.
TRIAL_NAME_PATTERN = r"^d([0-9])p([0-9]+)([MF])\z"

# Dataset flags of an evaluation run and the room each one reads.
DATASETS = {"-s1": (1, False), "-s2": (2, False), "-s1b": (1, True), "-s2b": (2, True)}
# Evaluation method flags: 80/20 holdout and 10-fold cross-validation.
METHODS = {"-ho": "holdout", "-cv": "cross_validation"}
SCALINGS = ("per_split", "train")

SENSOR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("trial_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("acc_frontal", T.DoubleType()),
        T.StructField("acc_vertical", T.DoubleType()),
        T.StructField("acc_lateral", T.DoubleType()),
        T.StructField("antenna_id", T.IntegerType()),
        T.StructField("rssi", T.DoubleType()),
        T.StructField("phase", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("activity", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Schema of a headerless trial CSV file: nine numbers per line.
TRIAL_CSV_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f in ("antenna_id", "activity") else T.DoubleType()) for f in MEASUREMENT]
)

# Columns of a parsed landing line, as stored by the ingest job.
INGESTED_COLUMNS = (
    ["file_name", "line_no", "delivered_at"] + MEASUREMENT + ["room", "trial_no", "gender"]
)
