"""Streaming jobs over the meter feed.

Both jobs read the readings as a file stream.  Tables that only grow are
written by Spark's file sink, whose log lists the files of each finished
micro-batch once, also after a failure or restart.  Windows change while
readings come in: each batch appends the values it changed, and readers take
the newest, so a batch written twice does no harm.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewell.functions.numeric import clean_double
from tidewell.plans.outputs import RunOutputs
from tidewell.sources.files import is_folder

LATE_LIMIT_HOURS = 6


#: Input of a micro-batch: small files share one, so their number doesn't set the number of batches.
BATCH_BYTES = 8 << 30


def _file_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """A Parquet file stream over a folder, or over one file of a folder.

    A table's folder may be named like a file.
    """
    if source.endswith(".parquet") and "/" in source and not is_folder(spark, source):
        folder, name = source.rsplit("/", 1)
        return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES) \
            .option("pathGlobFilter", name).parquet(folder)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def _append(df: DataFrame, table: str, checkpoint: str) -> None:
    _run(df.writeStream.format("parquet").option("path", table), checkpoint)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_readings(spark: SparkSession, source: str, table: str, checkpoint: str, schema) -> None:
    """Stream readings from ``source`` into ``table`` once per reading_id.

    Spark's streaming de-duplication keeps every id seen so far in the
    query's state store: the ids are hash-partitioned over the shuffle
    partitions (fixed at the first start) and saved with the checkpoint, so
    each micro-batch only looks up its own ids instead of scanning the
    stored table.  No watermark bounds the state, because nothing bounds how
    late a re-sent message may arrive; with the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) the ids live on
    executor disk rather than in memory.
    """
    fresh = _file_stream(spark, source, schema).dropDuplicates(["reading_id"]) \
        .withColumn("power_kw", clean_double("power_kw"))
    _append(fresh, table, checkpoint)


def ingest_readings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the meter feed into a readings table exactly once.

    The stream is run, stopped, and started again from the same checkpoint;
    the second start finds nothing new, so the table is unchanged.
    """
    out = RunOutputs(spark, "ingest_readings_stream", out_dir)
    source = f"{data_dir.rstrip('/')}/meter_readings.parquet"
    schema = spark.read.parquet(source).schema
    for _ in range(2):
        ingest_readings(spark, source, out.path("readings"), out.path("_checkpoint"), schema)
    return spark.read.schema(schema).parquet(out.path("readings"))


def hourly_consumption(spark: SparkSession, source: str, windows: str, late: str, checkpoint: str,
                       schema, late_hours: int = LATE_LIMIT_HOURS) -> None:
    """Tumbling one-hour consumption per consumer with a lateness limit.

    A reading is on time when received_ts <= window start + 1 hour +
    ``late_hours``; later ones go to the ``late`` table and never change a
    window.  On-time readings are de-duplicated by id and aggregated in update
    mode; each batch writes the windows it changed, and the newest write of a
    window is its value.
    """
    stream = _file_stream(spark, source, schema)
    start = F.date_trunc("hour", F.col("reading_ts")).cast("timestamp_ntz")
    limit = start + F.expr(f"INTERVAL {1 + late_hours} HOURS")
    tagged = stream.withColumn("window_start", start).withColumn("late", F.col("received_ts") > limit)

    _append(tagged.where("late").drop("late").dropDuplicates(["reading_id"]), late, checkpoint + "/late")

    # Lateness is settled by the time of arrival above.  A watermark would drop
    # on-time readings that come in a later micro-batch than newer ones, so the
    # ids and open windows stay in the state store.
    on_time = tagged.where(~F.col("late")).dropDuplicates(["reading_id"])
    agg = on_time.groupBy("consumer_id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(clean_double("power_kw")).alias("sum_kw"),
        F.max(clean_double("power_kw")).alias("max_kw"))

    def window_sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("consumer_id", "window_start", "readings", "sum_kw", "max_kw")
        rows.write.mode("append").parquet(f"{windows}/batch={batch_id}")

    _run(agg.writeStream.outputMode("update").foreachBatch(window_sink), checkpoint + "/windows")


def latest_windows(spark: SparkSession, windows: str) -> DataFrame:
    """The newest written value of every (consumer, window)."""
    stored = spark.read.parquet(windows)
    w = Window.partitionBy("consumer_id", "window_start").orderBy(F.col("batch").desc())
    return stored.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "batch")


def stream_hourly_consumption(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly on-time consumption per consumer from the meter stream.

    Finished windows go to the ``windows`` table and too-late readings to
    ``late_readings``; the run is restarted once from its checkpoint to
    show that the result does not change.
    """
    out = RunOutputs(spark, "stream_hourly_consumption", out_dir)
    source = f"{data_dir.rstrip('/')}/meter_readings.parquet"
    schema = spark.read.parquet(source).schema
    for _ in range(2):
        hourly_consumption(spark, source, out.path("_updates"), out.path("late_readings"),
                           out.path("_checkpoint"), schema)
    out.table("windows", latest_windows(spark, out.path("_updates")))
    return out.read("windows")
