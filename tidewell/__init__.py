"""tidewell: Spark-native cleaning, time-series, text and modelling jobs.

Every public function either builds a column expression, transforms a
DataFrame, or runs a whole job over a folder of Parquet tables.  The heavy
work always stays inside Spark: column expressions first, MLlib where a
model is fitted, and Arrow-batched pandas functions only for per-series
numerics whose input is bounded by the calendar, not by the data volume.
"""

__version__ = "0.1.0"
