"""Order export jobs: cleaning, repair and revenue analytics.

Input tables: ``shop_orders`` (one line per received order record, with
repeated order ids, messy labels, gaps, invalid ratings and wrong totals)
and the small fixed ``product_catalog``.

The cleaning job runs, in this order: quarantine rows whose date text is
not a real day; fill missing quantity and discount with the median of the
same raw product; canonical city and product labels; keep the first record
per order id; recompute totals; drop price outliers by the 1.5 IQR rule;
blank invalid ratings and fill them with the product's median rating; add
the catalogue cost.  The order matters: medians are taken on raw labels and
before deduplication, so repeated records weigh in the fill values.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewell.functions.dates import parse_date_text
from tidewell.functions.labels import normalize_label
from tidewell.operators.aggregates import (
    correlation_matrix, duplicate_share, group_profile, missing_report,
    pivot_sum, quality_index, summarize, top_k_share,
)
from tidewell.operators.cleaning import (
    dedup_first, impute_by_group, iqr_fence_values, iqr_outliers, normalize_labels, zscore,
)
from tidewell.operators.ranking import null_safe_join, exact_quantiles, running_sum
from tidewell.operators.regression import gram, solve_ols
from tidewell.operators.relational import (
    best_period, date_parts, label_encode, rolling_mean, seasonal_spread, share_reached_at, sort_rows, unmatched_share,
)
from tidewell.plans.outputs import RunOutputs
from tidewell.plans.reviews import LEXICON_SENTIMENT_SQL, lexicon_sentiment
from tidewell.plans.sqltext import duck_date, duck_norm
from tidewell.session import cut_lineage, read_table

RAW_COLUMNS = ["order_id", "order_date", "city", "product", "quantity", "price",
               "discount", "rating", "total"]
CLEAN_COLUMNS = ["order_id", "order_date", "city", "product", "quantity", "price",
                 "discount", "rating", "total", "cost"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    # The catalogue is a reference table; it is broadcast only while its size is checked small.
    return read_table(spark, data_dir, "product_catalog")


def _line_total() -> F.Column:
    return F.col("quantity") * F.col("price") * (F.lit(1.0) - F.col("discount"))


# --------------------------------------------------------------------------
# Whole-export profiling
# --------------------------------------------------------------------------

def duplicate_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order rows that repeat an order id seen before."""
    return duplicate_share(_orders(spark, data_dir), "order_id")


DUPLICATE_ORDER_SHARE_SQL = """
SELECT count(*) AS rows, count(DISTINCT order_id) AS distinct_ids,
       1 - count(DISTINCT order_id) / count(*) AS duplicate_share
FROM shop_orders
"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the raw export (columns with >= 1)."""
    return missing_report(_orders(spark, data_dir))


MISSING_VALUE_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) - count(row_no) AS row_no, count(*) - count(order_id) AS order_id,
         count(*) - count(order_date) AS order_date, count(*) - count(city) AS city,
         count(*) - count(product) AS product, count(*) - count(quantity) AS quantity,
         count(*) - count(price) AS price, count(*) - count(discount) AS discount,
         count(*) - count(rating) AS rating, count(*) - count(total) AS total,
         count(*) - count(note) AS note
  FROM shop_orders)
SELECT "column", missing, 100.0 * missing / n AS missing_pct
FROM (UNPIVOT c ON row_no, order_id, order_date, city, product, quantity, price,
      discount, rating, total, note INTO NAME "column" VALUE missing)
WHERE missing > 0
"""


def summarize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, sum, mean, min, max and sample std of the numeric columns."""
    return summarize(_orders(spark, data_dir), ["quantity", "price", "discount", "rating", "total"])


SUMMARIZE_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, sum({c})::DOUBLE AS total_sum, "
    f"avg({c}) AS mean, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
    f"stddev_samp({c}) AS std FROM shop_orders"
    for c in ["quantity", "price", "discount", "rating", "total"])


# --------------------------------------------------------------------------
# Single cleaning steps
# --------------------------------------------------------------------------

def impute_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantity and discount with the median of the raw product group."""
    orders = _orders(spark, data_dir)
    filled = impute_by_group(orders, ["quantity", "discount"], ["product"])
    before = orders.agg(F.avg("total")).scalar()
    after = filled.agg(F.avg(_line_total())).scalar()
    return filled.select("row_no", "product", "quantity", "discount",
                         before.alias("mean_total_before"), after.alias("mean_total_after"))


IMPUTE_BY_PRODUCT_SQL = """
WITH m AS (
  SELECT product, quantile_cont(quantity, 0.5) AS mq, quantile_cont(discount, 0.5) AS md
  FROM shop_orders WHERE product IS NOT NULL GROUP BY product),
f AS (
  SELECT o.row_no, o.product, coalesce(o.quantity, m.mq) AS quantity,
         coalesce(o.discount, m.md) AS discount, o.price
  FROM shop_orders o LEFT JOIN m ON o.product = m.product)
SELECT row_no, product, quantity, discount,
       (SELECT avg(total) FROM shop_orders) AS mean_total_before,
       (SELECT avg(quantity * price * (1 - discount)) FROM f) AS mean_total_after
FROM f
"""


def normalize_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical city and product labels per row."""
    return normalize_labels(_orders(spark, data_dir), ["city", "product"]).select("row_no", "city", "product")


NORMALIZE_LABELS_SQL = f"""
SELECT row_no, {duck_norm('city')} AS city, {duck_norm('product')} AS product FROM shop_orders
"""


def dedup_orders_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: the first record received (smallest row_no)."""
    return dedup_first(_orders(spark, data_dir), ["order_id"], ["row_no"])


DEDUP_ORDERS_FIRST_SQL = """
SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
"""


def dedup_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city lost by removing repeated order ids."""
    orders = _orders(spark, data_dir)
    firsts = orders.groupBy("order_id").agg(F.min("row_no").alias("row_no")) \
        .withColumn("__first", F.lit(True))
    marked = orders.join(firsts, ["order_id", "row_no"], "left") \
        .withColumn("city", normalize_label("city")).where(F.col("city").isNotNull())
    out = marked.groupBy("city").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("before"),
        F.coalesce(F.sum(F.when(F.col("__first"), F.col("total"))), F.lit(0.0)).alias("after"))
    return out.withColumn("loss", F.col("before") - F.col("after"))


DEDUP_REVENUE_LOSS_SQL = f"""
WITH f AS (SELECT order_id, min(row_no) AS row_no FROM shop_orders GROUP BY order_id),
m AS (SELECT {duck_norm('o.city')} AS city, o.total, f.row_no IS NOT NULL AS first
      FROM shop_orders o LEFT JOIN f ON o.order_id = f.order_id AND o.row_no = f.row_no)
SELECT city, coalesce(sum(total), 0)::DOUBLE AS before,
       coalesce(sum(CASE WHEN first THEN total END), 0)::DOUBLE AS after,
       coalesce(sum(total), 0) - coalesce(sum(CASE WHEN first THEN total END), 0) AS loss
FROM m WHERE city IS NOT NULL GROUP BY city
"""


def reconcile(df: DataFrame, tol: float = 0.01) -> DataFrame:
    """Recompute totals and mark recorded totals off by more than ``tol``."""
    expected = _line_total()
    return df.withColumns({
        "recorded_total": F.col("total"),
        "total": expected,
    }).withColumns({
        "gap": F.abs(F.col("recorded_total") - F.col("total")),
    }).withColumn("mismatch", F.coalesce(F.col("gap") > F.lit(tol), F.lit(False)))


def reconcile_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag totals that disagree with quantity, price and discount; overwrite all."""
    out = RunOutputs(spark, "reconcile_totals", out_dir)
    fixed = reconcile(_orders(spark, data_dir))
    # Before: recorded totals against the formula; after: the repaired ones.
    out.metrics_from(fixed.agg(
        F.count_if("mismatch").alias("mismatches_before"),
        F.avg("gap").alias("mean_gap_before"),
        F.count_if(F.abs(F.col("total") - _line_total()) > 0.01).alias("mismatches_after"),
        F.avg(F.abs(F.col("total") - _line_total())).alias("mean_gap_after")))
    out.flush()
    return fixed.select("row_no", "order_id", "recorded_total", "total", "mismatch", "gap")


RECONCILE_TOTALS_SQL = """
SELECT row_no, order_id, total AS recorded_total,
       quantity * price * (1 - discount) AS total,
       coalesce(abs(total - quantity * price * (1 - discount)) > 0.01, false) AS mismatch,
       abs(total - quantity * price * (1 - discount)) AS gap
FROM shop_orders
"""


def price_iqr_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows kept by the 1.5 IQR rule on price, with the fences."""
    out = RunOutputs(spark, "price_iqr_outliers", out_dir)
    orders = _orders(spark, data_dir)
    flagged = iqr_outliers(orders, "price", 1.5, "flag")
    out.metrics_from(flagged.agg(F.count_if("outlier").alias("outliers_removed")))
    out.flush()
    return flagged.where(~F.col("outlier")).select("row_no", "order_id", "price", "lo", "hi")


PRICE_IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM shop_orders),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT o.row_no, o.order_id, o.price, f.lo, f.hi
FROM shop_orders o, f
WHERE NOT coalesce(o.price < f.lo OR o.price > f.hi, false)
"""


def repair_rating(df: DataFrame, product: str = "product", rating: str = "rating") -> DataFrame:
    """Blank ratings outside 1..5, then fill with the product's median rating."""
    valid = df.withColumn(rating, F.when(F.col(rating).between(1, 5), F.col(rating).cast("double")))
    meds = exact_quantiles(valid.where(F.col(product).isNotNull()), rating,
                           {"__rating_med": 0.5}, [product]).drop("n")
    return valid.join(meds, product, "left") \
        .withColumn(rating, F.coalesce(F.col(rating), F.col("__rating_med"))).drop("__rating_med")


def repair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank ratings outside 1 to 5 and fill gaps with the product's median rating."""
    orders = _orders(spark, data_dir).withColumn("product", normalize_label("product"))
    before = orders.agg(F.avg("rating")).scalar()
    fixed = repair_rating(orders.select("row_no", "product", "rating"))
    after = fixed.agg(F.avg("rating")).scalar()
    return fixed.select("row_no", "product", "rating", before.alias("mean_before"),
                        after.alias("mean_after"))


REPAIR_RATINGS_SQL = f"""
WITH o AS (SELECT row_no, {duck_norm('product')} AS product,
                  CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END AS rating FROM shop_orders),
m AS (SELECT product, quantile_cont(rating, 0.5) AS mr FROM o WHERE product IS NOT NULL GROUP BY product),
f AS (SELECT o.row_no, o.product, coalesce(o.rating, m.mr) AS rating FROM o LEFT JOIN m ON o.product = m.product)
SELECT row_no, product, rating, (SELECT avg(rating) FROM shop_orders) AS mean_before,
       (SELECT avg(rating) FROM f) AS mean_after
FROM f
"""


def parse_order_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed order dates with year, month and month start; bad text quarantined."""
    out = RunOutputs(spark, "parse_order_dates", out_dir)
    orders = date_parts(_orders(spark, data_dir), "order_date", "order")
    out.table("quarantine", orders.where(F.col("order_day").isNull())
              .select("row_no", F.col("order_date").alias("raw_text")))
    return orders.where(F.col("order_day").isNotNull()).select("row_no", "order_day", "year", "month", "month_start")


PARSE_ORDER_DATES_SQL = f"""
SELECT row_no, d AS order_day, year(d)::INT AS year, month(d)::INT AS month,
       date_trunc('month', d)::DATE AS month_start
FROM (SELECT row_no, {duck_date('order_date')} AS d FROM shop_orders) WHERE d IS NOT NULL
"""


def label_encode_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical (byte order) 0-based code of each normalised product."""
    orders = _orders(spark, data_dir).select("row_no", normalize_label("product").alias("product"))
    return label_encode(orders, "product", "code").select("row_no", "product", "code")


LABEL_ENCODE_PRODUCT_SQL = f"""
WITH o AS (SELECT row_no, {duck_norm('product')} AS product FROM shop_orders),
l AS (SELECT product, (row_number() OVER (ORDER BY product) - 1)::INT AS code
      FROM (SELECT DISTINCT product FROM o WHERE product IS NOT NULL))
SELECT o.row_no, o.product, l.code FROM o LEFT JOIN l ON o.product = l.product
"""


def enrich(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join with the catalogue on the product name; ``matched`` marks hits."""
    dim = catalog.select("product", "cost").withColumn("matched", F.lit(True))
    return df.join(dim, "product", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def enrich_orders_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders left-joined with the catalogue, marking matched rows."""
    orders = _orders(spark, data_dir).select("row_no", "order_id", normalize_label("product").alias("product"))
    return enrich(orders, _catalog(spark, data_dir)).select("row_no", "order_id", "product", "cost", "matched")


ENRICH_ORDERS_CATALOG_SQL = f"""
SELECT o.row_no, o.order_id, o.product, c.cost, c.product IS NOT NULL AS matched
FROM (SELECT row_no, order_id, {duck_norm('product')} AS product FROM shop_orders) o
LEFT JOIN product_catalog c ON o.product = c.product
"""


def catalog_unmatched_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order rows with no catalogue entry, listing the unmatched products."""
    products = _orders(spark, data_dir).select(normalize_label("product").alias("product"))
    return unmatched_share(products, _catalog(spark, data_dir), "product")


CATALOG_UNMATCHED_SHARE_SQL = f"""
WITH o AS (SELECT {duck_norm('product')} AS product FROM shop_orders),
u AS (SELECT o.product FROM o LEFT JOIN product_catalog c ON o.product = c.product WHERE c.product IS NULL)
SELECT product, count(*) AS rows, 100.0 * (SELECT count(*) FROM u) / (SELECT count(*) FROM shop_orders) AS unmatched_pct
FROM u GROUP BY product
"""


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of price per normalised product."""
    orders = _orders(spark, data_dir).select(normalize_label("product").alias("product"), "price")
    q = exact_quantiles(orders, "price", {"q25": 0.25, "median": 0.5, "q75": 0.75}, ["product"]).drop("n")
    groups = orders.select("product").distinct()
    return null_safe_join(groups, q, ["product"], "left").select("product", "q25", "median", "q75")


PRICE_QUANTILES_SQL = f"""
SELECT product, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75
FROM (SELECT {duck_norm('product')} AS product, price FROM shop_orders) GROUP BY product
"""


def best_month_for_cities(spark: SparkSession, data_dir: str,
                          cities: tuple[str, ...] = ("Marrowby", "Kelvindale")) -> DataFrame:
    """The month with the highest mean recorded total among the chosen cities."""
    orders = _orders(spark, data_dir).withColumn("city", normalize_label("city")) \
        .withColumn("day", parse_date_text("order_date"))
    chosen = orders.where(F.col("city").isin(list(cities)) & F.col("day").isNotNull())
    return best_period(chosen, "day", "total", "month").select(
        F.col("period_start").alias("month_start"), F.col("mean_value").alias("mean_total"))


BEST_MONTH_FOR_CITIES_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month_start, avg(total) AS mean_total
FROM (SELECT {duck_norm('city')} AS city, {duck_date('order_date')} AS d, total FROM shop_orders)
WHERE city IN ('Marrowby', 'Kelvindale') AND d IS NOT NULL
GROUP BY 1 HAVING avg(total) IS NOT NULL ORDER BY mean_total DESC, month_start LIMIT 1
"""


def city_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city (rows) and catalogue product (columns)."""
    catalog = _catalog(spark, data_dir)
    # Catalogue names become the columns.
    names = [r["product"] for r in catalog.select("product").collect()]
    orders = _orders(spark, data_dir).select(
        normalize_label("city").alias("city"), normalize_label("product").alias("product"), "total") \
        .where(F.col("city").isNotNull())
    wide = pivot_sum(orders, "city", "product", "total", names)
    return wide.select("city", *[F.col(f"`{n}`").cast("double").alias(n.replace(" ", "_").replace("-", "_"))
                                 for n in names])


CATALOG_PIVOT_PRODUCTS = ["Tablet", "Headset", "Router", "Charger", "Smart Lamp", "Printer",
                          "E-Reader", "Speaker", "Projector", "Webcam Pro"]

CITY_PRODUCT_PIVOT_SQL = f"""
WITH o AS (SELECT {duck_norm('city')} AS city, {duck_norm('product')} AS product, total FROM shop_orders)
SELECT city, {", ".join(f"sum(CASE WHEN product = '{p}' THEN total END) AS {p.replace(' ', '_').replace('-', '_')}"
                        for p in CATALOG_PIVOT_PRODUCTS)}
FROM o WHERE city IS NOT NULL GROUP BY city
"""


# --------------------------------------------------------------------------
# The whole cleaning job and the analytics on its output
# --------------------------------------------------------------------------

def clean_orders_frames(orders: DataFrame, catalog: DataFrame,
                        materialize=None) -> dict[str, DataFrame]:
    """The cleaning plan: ``clean`` plus its side outputs.

    ``materialize`` (e.g. a reliable checkpoint) is applied once the rows
    are deduplicated and repaired -- the stage that the fences, the
    outlier filter, the rating medians and the reports all read -- so the
    imputation medians upstream are computed once, not per consumer.
    """
    keep = materialize or (lambda df: df)
    dated = orders.withColumn("__day", parse_date_text("order_date"))
    quarantine = dated.where(F.col("__day").isNull()).drop("__day")
    kept = dated.where(F.col("__day").isNotNull())
    missing_before = missing_report(kept.drop("__day"))
    # The free-text note is not part of the cleaned table: drop it before
    # the shuffles so long notes are never moved.
    imputed = impute_by_group(kept.drop("note"), ["quantity", "discount"], ["product"])
    normed = normalize_labels(imputed, ["city", "product"])
    deduped = dedup_first(normed, ["order_id"], ["row_no"])
    recon = keep(reconcile(deduped))
    lo, hi = iqr_fence_values(recon, "price", 1.5)
    outlier = F.coalesce((F.col("price") < F.lit(lo)) | (F.col("price") > F.lit(hi)), F.lit(False))
    marked = recon.withColumn("__outlier", outlier)
    kept_prices = marked.where(~F.col("__outlier"))
    rated = repair_rating(kept_prices)
    clean = enrich(rated, catalog).select(
        "order_id", F.col("__day").alias("order_date"), "city", "product", "quantity", "price",
        "discount", "rating", "total", "cost")
    return {
        "clean": clean,
        "quarantine": quarantine,
        "missing_before": missing_before,
        "reconciled": marked,
        "imputed": imputed,
        "rated": rated,
    }


def clean_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole order-cleaning job; writes the cleaned table and side outputs.

    Outputs below the run folder: ``quarantine`` (raw rows with bad dates),
    ``missing_before`` (missing cells per column before imputation),
    ``clean_orders`` (the result) and a metrics report with the number and
    mean gap of mismatched totals and the number of price outliers removed.
    The returned DataFrame reads the written table back.
    """
    out = RunOutputs(spark, "clean_orders", out_dir)
    orders_df = _orders(spark, data_dir)
    # The side outputs only depend on the raw rows: write them as concurrent
    # jobs while the cleaning stages run.
    dated = orders_df.withColumn("__day", parse_date_text("order_date"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        side = [pool.submit(out.table, "quarantine", dated.where(F.col("__day").isNull()).drop("__day")),
                pool.submit(out.table, "missing_before",
                            missing_report(dated.where(F.col("__day").isNotNull()).drop("__day")))]
        frames = clean_orders_frames(orders_df, _catalog(spark, data_dir), cut_lineage)
        out.metrics_from(frames["reconciled"].agg(
            F.count_if("mismatch").alias("total_mismatches"),
            F.avg(F.when(F.col("mismatch"), F.col("gap"))).alias("mean_mismatch_gap"),
            F.count_if("__outlier").alias("price_outliers_removed")))
        out.table("clean_orders", frames["clean"])
        for f in side:
            f.result()
    out.flush()
    return out.read("clean_orders")


def orders_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned orders in the order of their dates, then of their ids.

    The table ``orders_by_date`` holds the same sequence: its files follow one
    another by name, and so do the rows in each.
    """
    out = RunOutputs(spark, "orders_by_date", out_dir)
    order = ["order_date", "order_id"]
    out.table("orders_by_date", sort_rows(clean_orders(spark, data_dir, out.path("cleaning")), order))
    # Spark reads large files first, whatever their names, so a reader sorts again.
    return sort_rows(out.read("orders_by_date"), order)


def month_city_table(clean: DataFrame) -> DataFrame:
    """Orders and revenue for every pair of a calendar month and a city that occur, even if never together."""
    sums = clean.where(F.col("city").isNotNull()).groupBy(F.month("order_date").alias("month"), "city").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"))
    # All orders count for the months, also those without a city: twelve numbers at most.
    months = clean.agg(F.collect_set(F.month("order_date"))).scalar()
    pairs = sums.select("city").distinct().withColumn("month", F.explode(months))
    return pairs.join(sums, ["month", "city"], "left").select("month", "city", F.coalesce("orders", F.lit(0)).alias("orders"), "revenue")


def monthly_city_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue of cleaned orders by month of the year and city."""
    return month_city_table(clean_orders(spark, data_dir, out_dir))


def scorecard(clean: DataFrame, catalog: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per product: orders, revenue, margin and rating, and the number and mean polarity of its reviews.

    ``polarity`` has a row per review with product and polarity.  A product is
    listed if orders, catalogue or reviews name it.
    """
    margin = F.col("total") - F.col("quantity") * F.col("cost")
    sales = clean.groupBy("product").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"), F.sum(margin).alias("margin"),
                                         F.avg("rating").alias("mean_rating"))
    voices = polarity.groupBy("product").agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.coalesce("polarity", F.lit(0.0))).alias("mean_polarity"))
    joined = catalog.select("product").distinct().join(sales, "product", "full").join(voices, "product", "full").where(F.col("product").isNotNull())
    return joined.select("product", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "margin", "mean_rating",
                         F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_polarity")


def product_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each product earns and what its buyers say."""
    out = RunOutputs(spark, "product_scorecard", out_dir)
    clean = clean_orders(spark, data_dir, out.path("cleaning"))
    polarity = lexicon_sentiment(spark, data_dir).select("review_id", "polarity")
    reviews = read_table(spark, data_dir, "customer_reviews").select("review_id", "product").join(polarity, "review_id", "left")
    out.table("scorecard", scorecard(clean, _catalog(spark, data_dir), reviews))
    return out.read("scorecard")


PIPELINE_REPORT_COLUMNS = ["raw_rows", "quarantined", "quantity_filled", "discount_filled",
                           "duplicates_dropped", "totals_mismatched", "price_outliers_removed",
                           "ratings_filled", "clean_rows"]


def order_pipeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with what each cleaning step did to the order export.

    Counts, in step order: raw rows, rows quarantined for a bad date,
    quantities and discounts filled from product medians, repeated records
    dropped, recorded totals that disagreed with the recomputed ones, price
    outliers removed, missing or out-of-range ratings filled with the
    product median, and rows in the cleaned table.  The counts come from
    five aggregates over the cleaning plan itself (the deduplicated stage
    is checkpointed once and shared); only the nine numbers reach the
    driver.
    """
    raw = _orders(spark, data_dir)
    frames = clean_orders_frames(raw, _catalog(spark, data_dir), cut_lineage)
    dated = raw.withColumn("__kept", parse_date_text("order_date").isNotNull())
    kept = F.col("__kept")
    valid_rating = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
    aggregates = [
        dated.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(~kept).alias("quarantined"),
                  F.count_if(kept).alias("kept"),
                  F.count_if(kept & F.col("quantity").isNull()).alias("q_before"),
                  F.count_if(kept & F.col("discount").isNull()).alias("d_before")),
        frames["imputed"].agg(F.count_if(F.col("quantity").isNull()).alias("q_after"),
                              F.count_if(F.col("discount").isNull()).alias("d_after")),
        frames["reconciled"].agg(
            F.count(F.lit(1)).alias("deduped"), F.count_if("mismatch").alias("mismatched"),
            F.count_if("__outlier").alias("outliers"),
            F.count_if(~F.col("__outlier") & ~valid_rating).alias("r_before")),
        frames["rated"].agg(F.count_if(F.col("rating").isNull()).alias("r_after")),
        frames["clean"].agg(F.count(F.lit(1)).alias("n")),
    ]
    # Independent one-row jobs: run them side by side.
    with ThreadPoolExecutor(max_workers=len(aggregates)) as pool:
        a, b, c, d, e = pool.map(lambda df: df.first(), aggregates)
    row = (a["raw_rows"], a["quarantined"], a["q_before"] - b["q_after"], a["d_before"] - b["d_after"],
           a["kept"] - c["deduped"], c["mismatched"], c["outliers"], c["r_before"] - d["r_after"], e["n"])
    return spark.createDataFrame([row], ", ".join(f"{n} long" for n in PIPELINE_REPORT_COLUMNS))


_CLEAN_CTE = f"""
WITH dated AS (SELECT *, {duck_date('order_date')} AS order_day FROM shop_orders),
kept AS (SELECT * FROM dated WHERE order_day IS NOT NULL),
meds AS (SELECT product, quantile_cont(quantity, 0.5) AS mq, quantile_cont(discount, 0.5) AS md
         FROM kept WHERE product IS NOT NULL GROUP BY product),
imputed AS (SELECT k.* REPLACE (coalesce(k.quantity, m.mq) AS quantity, coalesce(k.discount, m.md) AS discount)
            FROM kept k LEFT JOIN meds m ON k.product = m.product),
normed AS (SELECT * REPLACE ({duck_norm('city')} AS city, {duck_norm('product')} AS product) FROM imputed),
dedup AS (SELECT * FROM normed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1),
recon AS (SELECT * REPLACE (quantity * price * (1 - discount) AS total) FROM dedup),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM recon),
kept2 AS (SELECT r.* FROM recon r, q
          WHERE NOT coalesce(r.price < q.q1 - 1.5 * (q.q3 - q.q1) OR r.price > q.q3 + 1.5 * (q.q3 - q.q1), false)),
rated AS (SELECT * REPLACE (CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END AS rating) FROM kept2),
rmed AS (SELECT product, quantile_cont(rating, 0.5) AS mr FROM rated
         WHERE product IS NOT NULL GROUP BY product),
clean AS (SELECT r.order_id, r.order_day AS order_date, r.city, r.product, r.quantity, r.price, r.discount,
                 coalesce(r.rating, m.mr) AS rating, r.total, c.cost
          FROM rated r LEFT JOIN rmed m ON r.product = m.product
          LEFT JOIN product_catalog c ON r.product = c.product)
"""

CLEAN_ORDERS_SQL = _CLEAN_CTE + "SELECT * FROM clean"

ORDERS_BY_DATE_SQL = CLEAN_ORDERS_SQL + " ORDER BY order_date, order_id"

PRODUCT_SCORECARD_SQL = _CLEAN_CTE + f"""
, o AS (SELECT product, count(*) AS orders, sum(total) AS revenue, sum(total - quantity * cost) AS margin, avg(rating) AS mean_rating
        FROM clean GROUP BY 1),
p AS (SELECT * FROM ({LEXICON_SENTIMENT_SQL})),
v AS (SELECT product, count(*) AS reviews, avg(polarity) AS mean_polarity FROM customer_reviews JOIN p USING (review_id) GROUP BY 1),
n AS (SELECT product FROM o UNION SELECT product FROM product_catalog UNION SELECT product FROM v)
SELECT product, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, margin, mean_rating,
       coalesce(reviews, 0) AS reviews, mean_polarity
FROM n LEFT JOIN o USING (product) LEFT JOIN v USING (product) WHERE product IS NOT NULL
"""

MONTHLY_CITY_REVENUE_SQL = _CLEAN_CTE + """
, m AS (SELECT DISTINCT month(order_date)::INT AS month FROM clean), c AS (SELECT DISTINCT city FROM clean WHERE city IS NOT NULL)
SELECT m.month, c.city, count(o.order_id) AS orders, CASE WHEN count(o.order_id) > 0 THEN coalesce(sum(o.total), 0) END AS revenue
FROM m CROSS JOIN c LEFT JOIN clean o ON o.city = c.city AND month(o.order_date) = m.month GROUP BY 1, 2
"""

ORDER_PIPELINE_REPORT_SQL = _CLEAN_CTE + """
SELECT (SELECT count(*) FROM dated) AS raw_rows,
       (SELECT count(*) FROM dated WHERE order_day IS NULL) AS quarantined,
       (SELECT count(*) FROM kept WHERE quantity IS NULL) - (SELECT count(*) FROM imputed WHERE quantity IS NULL)
           AS quantity_filled,
       (SELECT count(*) FROM kept WHERE discount IS NULL) - (SELECT count(*) FROM imputed WHERE discount IS NULL)
           AS discount_filled,
       (SELECT count(*) FROM normed) - (SELECT count(*) FROM dedup) AS duplicates_dropped,
       (SELECT count(*) FROM dedup WHERE abs(total - quantity * price * (1 - discount)) > 0.01) AS totals_mismatched,
       (SELECT count(*) FROM recon) - (SELECT count(*) FROM kept2) AS price_outliers_removed,
       (SELECT count(*) FROM rated r LEFT JOIN rmed m ON r.product = m.product
        WHERE r.rating IS NULL AND m.mr IS NOT NULL) AS ratings_filled,
       (SELECT count(*) FROM clean) AS clean_rows
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and continue from its written output."""
    return clean_orders(spark, data_dir)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products earn the revenue once the orders are cleaned."""
    clean = _clean(spark, data_dir).where(F.col("product").isNotNull())
    prof = group_profile(clean, "product", "total")
    # One row per product: ranking the grouped table is cheap.
    w = Window.orderBy(F.col("revenue").desc(), F.col("product").asc())
    return prof.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "product", "orders", "revenue", "mean_total", "median_total", "std_total", "share_pct", "rank")


PRODUCT_REVENUE_SQL = _CLEAN_CTE + """
, p AS (SELECT product, count(*) AS orders, coalesce(sum(total), 0)::DOUBLE AS revenue,
               avg(total) AS mean_total, quantile_cont(total, 0.5) AS median_total,
               stddev_samp(total) AS std_total
        FROM clean WHERE product IS NOT NULL GROUP BY product)
SELECT product, orders, revenue, mean_total, median_total, std_total,
       100.0 * revenue / nullif((SELECT sum(revenue) FROM p), 0) AS share_pct,
       (row_number() OVER (ORDER BY revenue DESC, product))::INT AS rank
FROM p
"""


def order_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality index of the export before and after cleaning."""
    raw = quality_index(_orders(spark, data_dir), "order_id", RAW_COLUMNS)
    clean = quality_index(_clean(spark, data_dir), "order_id", CLEAN_COLUMNS)
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(
        clean.select(F.lit("clean").alias("stage"), "*"))


def _dqi_sql(source: str, cols: list[str], stage: str) -> str:
    nulls = " + ".join(f"({c} IS NULL)::INT" for c in cols)
    return (f"SELECT '{stage}' AS stage, count(*) AS rows, "
            f"sum({nulls}) / (count(*) * {len(cols)}) AS missing_share, "
            f"1 - count(DISTINCT order_id) / count(*) AS duplicate_share, "
            f"1 - (sum({nulls}) / (count(*) * {len(cols)}) + 1 - count(DISTINCT order_id) / count(*) + 0.1) / 4 AS dqi "
            f"FROM {source}")


ORDER_QUALITY_INDEX_SQL = (_CLEAN_CTE + _dqi_sql("shop_orders", RAW_COLUMNS, "raw")
                           + " UNION ALL " + _dqi_sql("clean", CLEAN_COLUMNS, "clean"))


def price_zscore_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned orders whose price is more than three population std from the mean."""
    out = RunOutputs(spark, "price_zscore_outliers", out_dir)
    cleaned_run = RunOutputs(spark, "clean_orders")
    clean = clean_orders(spark, data_dir, cleaned_run.dir)
    scored = zscore(clean, "price", "z")
    hits = scored.where(F.abs(F.col("z")) > 3).select("order_id", "price", "z")
    iqr = spark.read.json(cleaned_run.path("_report")).first()
    out.metric("iqr_outliers", json.loads(iqr["metrics"])["price_outliers_removed"])
    out.metrics_from(hits.agg(F.count(F.lit(1)).alias("zscore_outliers")))
    out.flush()
    return hits


PRICE_ZSCORE_OUTLIERS_SQL = _CLEAN_CTE + """
, s AS (SELECT avg(price) AS m, stddev_pop(price) AS sd FROM clean)
SELECT order_id, price, (price - m) / sd AS z FROM clean, s
WHERE sd > 0 AND abs((price - m) / sd) > 3
"""


def top_products_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by cleaned revenue with shares, plus 'Other'."""
    return top_k_share(_clean(spark, data_dir), "product", "total", 5, "Other") \
        .select("rank", "product", "revenue", "share_pct")


TOP_PRODUCTS_SHARE_SQL = _CLEAN_CTE + """
, p AS (SELECT product, coalesce(sum(total), 0) AS revenue FROM clean WHERE product IS NOT NULL GROUP BY product),
r AS (SELECT product, revenue, row_number() OVER (ORDER BY revenue DESC, product) AS rn FROM p),
u AS (SELECT rn::INT AS rank, product, revenue FROM r WHERE rn <= 5
      UNION ALL SELECT 6, 'Other', sum(revenue) FROM r WHERE rn > 5 HAVING count(*) > 0)
SELECT rank, product, revenue, 100.0 * revenue / (SELECT sum(revenue) FROM p) AS share_pct FROM u
"""


def seasonal_spread_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, best minus worst calendar-month revenue; flag the most seasonal."""
    return seasonal_spread(_clean(spark, data_dir), "city", "order_date", "total")


SEASONAL_SPREAD_BY_CITY_SQL = _CLEAN_CTE + """
, m AS (SELECT city, month(order_date) AS mo, sum(total) AS s FROM clean WHERE city IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT city, max(s) - min(s) AS spread FROM m GROUP BY city),
t AS (SELECT city FROM sp ORDER BY spread DESC NULLS LAST, city LIMIT 1)
SELECT sp.city, sp.spread, sp.city IN (SELECT city FROM t) AS most_seasonal FROM sp
"""


def order_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price, quantity, discount and rating (cleaned orders)."""
    return correlation_matrix(_clean(spark, data_dir), ["price", "quantity", "discount", "rating"])


_CORR_COLS = ["price", "quantity", "discount", "rating"]
ORDER_CORRELATION_MATRIX_SQL = _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 "
    f"AND regr_syy({a}, {b}) > 0 THEN greatest(-1, least(1, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END AS r FROM clean"
    for a in _CORR_COLS for b in _CORR_COLS)


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue total of cleaned orders in (date, order id) order."""
    clean = _clean(spark, data_dir).select("order_id", "order_date", "total")
    run = running_sum(clean, ["order_date", "order_id"], "total", "__run")
    return run.select("order_id", "order_date", "total",
                      F.when(F.col("total").isNotNull(), F.col("__run")).alias("cum_total"))


CUMULATIVE_REVENUE_SQL = _CLEAN_CTE + """
SELECT order_id, order_date, total,
       CASE WHEN total IS NOT NULL THEN sum(total) OVER (ORDER BY order_date, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_total
FROM clean
"""


def half_revenue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date by which cleaned orders reach half of all revenue."""
    return share_reached_at(_clean(spark, data_dir), "order_date", "total", 0.5)


HALF_REVENUE_DATE_SQL = _CLEAN_CTE + """
, d AS (SELECT order_date, coalesce(sum(total), 0) AS rev FROM clean GROUP BY order_date),
h AS (SELECT 0.5 * (SELECT sum(total) FROM clean) AS half),
r AS (SELECT order_date, sum(rev) OVER (ORDER BY order_date) AS run FROM d)
SELECT min(order_date) AS reached_on, (SELECT half FROM h) AS half FROM r
WHERE run >= (SELECT half FROM h) HAVING min(order_date) IS NOT NULL
"""


def rolling_daily_revenue(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Trailing mean of daily revenue over the last ``window`` observed dates."""
    return rolling_mean(_clean(spark, data_dir), "order_date", "total", window) \
        .withColumnRenamed(f"rolling_{window}", "rolling_7")


ROLLING_DAILY_REVENUE_SQL = _CLEAN_CTE + """
SELECT order_date, revenue, avg(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7
FROM (SELECT order_date, coalesce(sum(total), 0)::DOUBLE AS revenue FROM clean GROUP BY order_date)
"""


def order_total_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of cleaned totals on standardised price, quantity and discount vs price only."""
    feats = ["price", "quantity", "discount"]
    clean = _clean(spark, data_dir).where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull()
        & F.col("discount").isNotNull() & F.col("total").isNotNull())
    stats = clean.agg(*[F.avg(f).alias(f"m_{f}") for f in feats],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in feats]).first()
    scaled = clean.select("total", *[
        (F.lit(0.0) if not stats[f"s_{f}"] else (F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(stats[f"s_{f}"])).alias(f)
        for f in feats]).cache()
    rows = []
    try:
        for model, use in (("full", feats), ("price_only", ["price"])):
            fit = solve_ols(gram(scaled, use, "total"))
            if fit is None:
                continue
            b, w = fit
            pred = F.lit(float(b))
            for f, wf in zip(use, w):
                pred = pred + F.lit(float(wf)) * F.col(f)
            mse = scaled.agg(F.avg((F.col("total") - pred) ** 2)).first()[0]
            rows.append((model, "intercept", float(b), mse))
            rows += [(model, f, float(wf), mse) for f, wf in zip(use, w)]
    finally:
        scaled.unpersist()
    return spark.createDataFrame(rows, "model string, term string, coef double, mse double")
