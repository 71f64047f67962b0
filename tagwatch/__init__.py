"""tagwatch: activity recognition from wearable RFID sensor readings on Spark.

The package turns landed trial files and gateway readings into labelled
examples, profiles and cleans them, rebalances classes, makes reproducible
splits, trains Spark ML classifiers and reports their scores as tables.
Everything is a DataFrame-in, DataFrame-out function so that the same code
runs on a laptop session or a large cluster.
"""

__version__ = "0.1.0"
