"""Tables kept up to date batch by batch: latest orders, their versions, and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.functions.numeric import clean_double
from tidewell.plans.outputs import RunOutputs
from tidewell.session import read_table
from tidewell.operators.sequences import nearest_known, running_total, split_in_order
from tidewell.streaming.merge import latest_rows, number_ranges, store_batch, upsert_batch

READING_ORDER = ["meter_id", "reading_ts", "reading_id", "consumer_id", "received_ts", "power_kw",
                 "temperature_c", "category"]


def upsert_orders_latest(spark: SparkSession, data_dir: str, batches: int = 5,
                         out_dir: str | None = None) -> DataFrame:
    """Merge the order export in row_no ranges into a table keyed by order_id.

    The record with the larger row_no wins; the last batch is applied twice,
    as a restart would, without changing the result.
    """
    out = RunOutputs(spark, "upsert_orders_latest", out_dir)
    cols = ["order_id", "row_no", "order_date", "city", "product", "quantity", "price", "discount",
            "rating", "total", "note"]
    parts = number_ranges(read_table(spark, data_dir, "shop_orders").select(*cols), "row_no", batches)
    for number, part in [*enumerate(parts), (batches - 1, parts[-1])]:
        upsert_batch(out.path("orders"), number, part, ["order_id"], ["row_no"])
    return latest_rows(spark, out.path("orders"), ["order_id"], ["row_no"])


UPSERT_ORDERS_LATEST_SQL = """
SELECT order_id, row_no, order_date, city, product, quantity, price, discount, rating, total, note
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no DESC) = 1
"""


def upsert_meter_corrections(spark: SparkSession, data_dir: str, batches: int = 4,
                             out_dir: str | None = None) -> DataFrame:
    """Keep one reading per meter and hour: the one that arrived last.

    Batches are hash slices of reading_id applied in reverse order, to show
    that the merge does not depend on arrival order.
    """
    out = RunOutputs(spark, "upsert_meter_corrections", out_dir)
    readings = read_table(spark, data_dir, "meter_readings").withColumn("power_kw", clean_double("power_kw"))
    slice_of = F.pmod(F.xxhash64("reading_id"), F.lit(batches))
    keys, last = ["meter_id", "reading_ts"], ["received_ts", "reading_id"]
    for number in range(batches):
        part = readings.where(slice_of == batches - 1 - number).select(*READING_ORDER)
        upsert_batch(out.path("corrected"), number, part, keys, last)
    return latest_rows(spark, out.path("corrected"), keys, last)


UPSERT_METER_CORRECTIONS_SQL = """
SELECT meter_id, reading_ts, reading_id, consumer_id, received_ts,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, temperature_c, category
FROM meter_readings
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC, reading_id DESC) = 1
"""

VERSION_VALUES = ["quantity", "price", "discount"]


def equal_runs(rows: DataFrame, by: str, at: str, values: list[str]) -> DataFrame:
    """Number the versions of each ``by`` key: runs of rows, in the order of ``at``, with equal ``values``.

    Two NULLs are equal; a value that returns after a change is a new version.
    Returns the key, version (from 1), the values, valid_from and valid_to
    (``at`` of this version's and the next one's first row) and received, the
    number of rows.
    """
    state = F.struct(*values)
    ordered = nearest_known(split_in_order(rows, [by], [at]), [by], [at], {"state": state})
    begins = F.col("state_before").isNull() | ~F.col("state_before").eqNullSafe(state)
    numbered = running_total(ordered, [by], [at], begins.cast("int"), "version")
    # The first row of a version also says where the one before it ends.
    nothing = F.lit(None).cast("long")

    def fact(version, valid_from, valid_to, received):
        return F.struct(version.alias("version"), valid_from.alias("valid_from"), valid_to.alias("valid_to"), state.alias("state"), received.alias("received"))

    own = fact(F.col("version"), F.col(at), nothing, F.lit(1).cast("long"))
    end = fact(F.col("version") - 1, nothing, F.col(at), F.lit(0).cast("long"))
    facts = numbered.select(by, F.inline(F.when(begins & (F.col("version") > 1), F.array(own, end)).otherwise(F.array(own))))
    return facts.groupBy(by, F.col("version").cast("int").alias("version")).agg(
        F.min_by("state", "valid_from").alias("state"), F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"), F.sum("received").alias("received")) \
        .select(by, "version", *[F.col(f"state.{v}").alias(v) for v in values], "valid_from", "valid_to", "received")


def order_versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions of all orders, from the batches of export rows in ``table``."""
    # A batch that was written again after a crash may have left a row twice.
    rows = spark.read.parquet(table).drop("batch").dropDuplicates(["order_id", "row_no"])
    return equal_runs(rows, "order_id", "row_no", VERSION_VALUES)


def order_version_history(spark: SparkSession, data_dir: str, batches: int = 4, out_dir: str | None = None) -> DataFrame:
    """What quantity, price and discount applied to each order from which export row to which.

    The history is built from batches of ascending row numbers; the last one
    is sent twice, as after a restart, which changes nothing.
    """
    out = RunOutputs(spark, "order_version_history", out_dir)
    values = [clean_double(v).alias(v) for v in VERSION_VALUES]
    parts = number_ranges(read_table(spark, data_dir, "shop_orders").select("order_id", "row_no", *values), "row_no", batches)
    for number, part in [*enumerate(parts), (batches - 1, parts[-1])]:
        store_batch(out.path("received"), number, part)
    out.table("history", order_versions(spark, out.path("received")))
    return out.read("history")


ORDER_VERSION_HISTORY_SQL = """
WITH r AS (SELECT order_id, row_no, CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
                  CASE WHEN NOT isnan(price) THEN price END AS price, CASE WHEN NOT isnan(discount) THEN discount END AS discount
           FROM shop_orders),
p AS (SELECT *, row_number() OVER w AS k, lag(quantity) OVER w AS q, lag(price) OVER w AS p, lag(discount) OVER w AS d
      FROM r WINDOW w AS (PARTITION BY order_id ORDER BY row_no)),
v AS (SELECT *, sum(CASE WHEN k = 1 OR quantity IS DISTINCT FROM q OR price IS DISTINCT FROM p OR discount IS DISTINCT FROM d
                         THEN 1 ELSE 0 END) OVER (PARTITION BY order_id ORDER BY row_no) AS version FROM p),
g AS (SELECT order_id, version, first(quantity) AS quantity, first(price) AS price, first(discount) AS discount,
             min(row_no) AS valid_from, count(*) AS received FROM v GROUP BY order_id, version)
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to FROM g
"""

INGEST_READINGS_STREAM_SQL = """
SELECT reading_id, meter_id, consumer_id, reading_ts, received_ts,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, temperature_c, category
FROM (SELECT DISTINCT ON (reading_id) * FROM meter_readings)
"""

CACHE_READINGS_PARQUET_SQL = """
SELECT reading_id, meter_id, consumer_id, reading_ts, received_ts,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, temperature_c, category,
       reading_ts::DATE AS reading_day
FROM (SELECT DISTINCT ON (reading_id) * FROM meter_readings)
"""

STREAM_HOURLY_CONSUMPTION_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) *, CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS p
           FROM meter_readings),
t AS (SELECT *, date_trunc('hour', reading_ts) AS ws FROM r
      WHERE received_ts <= date_trunc('hour', reading_ts) + INTERVAL 7 HOUR)
SELECT consumer_id, ws AS window_start, count(*) AS readings, sum(p) AS sum_kw, max(p) AS max_kw
FROM t GROUP BY 1, 2
"""

EXPORT_READINGS_JSON_SQL = "SELECT * FROM meter_readings"
EXPORT_CONSUMERS_JDBC_SQL = "SELECT * FROM consumers"
LOAD_OR_GENERATE_SAMPLES_SQL = "SELECT * FROM magnetometer_samples"
