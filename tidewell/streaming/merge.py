"""Tables that are built batch by batch.

Each batch is written once, to a folder of its own; a batch whose folder is
complete is skipped.  A reader finds the present state from the rows of all
batches, so nothing that is stored ever changes, and a batch that was cut off
half-way and written again does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators.cleaning import dedup_latest
from tidewell.sources.files import path_exists


def store_batch(table: str, number: int, batch: DataFrame) -> bool:
    """Write batch ``number`` of ``table``; False if it is there already."""
    folder = f"{table}/batch={number}"
    if path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
        return False
    batch.write.mode("append").parquet(folder)
    return True


def upsert_batch(table: str, number: int, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> bool:
    """Store the last row of each key in ``batch``, by ``order_by``."""
    return store_batch(table, number, dedup_latest(batch, keys, order_by))


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The last row of each key over all batches of ``table``, by ``order_by``."""
    return dedup_latest(spark.read.parquet(table).drop("batch"), keys, order_by)


def number_ranges(df: DataFrame, number: str, batches: int) -> list[DataFrame]:
    """``df`` in ``batches`` parts by ascending ranges of the integer column ``number``."""
    ends = df.agg(F.min(number), F.max(number)).first()
    low, high = int(ends[0] or 0), int(ends[1] or 0)
    step = (high - low) // batches + 1
    at = F.floor((F.col(number) - low) / step)
    return [df.where(at == k) for k in range(batches)]
