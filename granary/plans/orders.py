"""Order queries: the order-line marts, reconciliations, retention and
per-truck / per-franchise reports over the point-of-sale tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import marts, upkeep
from granary.operators.joins import broadcast_if_small, left_join_nullable, shuffle_parts
from granary.operators.slices import SlicedTable
from granary.operators.versions import with_version
from granary.operators.windows import previous_row
from granary.session import prepare, run_dir, run_token
from granary.sources import catalog

SERVED_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return catalog.read_table(spark, data_dir, "order_header")


def unique_orders(order_header: DataFrame, columns: list[str] | None = None,
                  parts: tuple[int, ...] | None = None) -> DataFrame:
    """Order headers with repeated rows removed, keeping ``columns``.

    Copies share ``order_id``, so the distinct rows of any column set that
    includes it are the distinct orders.  Rows are hash partitioned by
    ``order_id`` first, so the distinct needs no second shuffle and a
    following join or aggregate on ``order_id`` reuses the partitioning.
    Both sides of such a join need the same ``parts``; the default suits the
    orders alone.
    """
    cols = columns or order_header.columns
    if "order_id" not in cols:
        cols = ["order_id", *cols]
    parts = shuffle_parts(order_header) if parts is None else parts
    return order_header.select(*cols).repartition(*parts, "order_id").distinct()


def unique_lines(order_detail: DataFrame, parts: tuple[int, ...] | None = None) -> DataFrame:
    """Sale lines with repeated rows removed, hash partitioned by ``order_id``
    so a following per-order aggregate or join needs no further shuffle."""
    parts = shuffle_parts(order_detail) if parts is None else parts
    return order_detail.repartition(*parts, "order_id").dropDuplicates(["order_id", "order_detail_id"])


def _scratch_namespace(spark: SparkSession, job: str) -> str:
    work = run_dir(spark, job)
    ns = f"{job}_{run_token()}"
    return catalog.create_namespace(spark, ns, f"{work}/{ns}.db")


# ------------------------------------------------------------ order-line marts

def _line_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Temporary views over the tables the order-line view reads."""
    return marts.register_files(spark, data_dir, marts.ORDER_LINE_TABLES)


def harmonized_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order-line view, one row per matched sale line."""
    prepare(spark)
    return marts.order_lines(spark, _line_tables(spark, data_dir))


def customer_loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and visited locations per member with orders."""
    prepare(spark)
    return marts.loyalty_metrics(
        spark, marts.register_files(spark, data_dir, ("order_header", "customer_loyalty")))


def analytics_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw, harmonized and analytics layers; return the analytics
    order-line view (order date first)."""
    prepare(spark)
    token = run_token()
    work = run_dir(spark, "analytics_orders_view")
    raw_ns, h_ns, a_ns = (f"{layer}_{token}" for layer in ("raw_pos", "harmonized", "analytics"))
    for ns in (raw_ns, h_ns, a_ns):
        catalog.create_namespace(spark, ns, f"{work}/{ns}.db")
    raw = marts.register_external(spark, data_dir, raw_ns)
    views = marts.publish_layers(spark, raw, h_ns, a_ns)
    return spark.table(views["analytics_orders"])


def distinct_cities_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct truck cities of the order-line view, sorted, null last."""
    prepare(spark)
    return marts.cities_with_sales(spark, _line_tables(spark, data_dir))


def brand_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and revenue per truck brand and month."""
    prepare(spark)
    lines = marts.order_lines(spark, _line_tables(spark, data_dir), members=False,
                              columns=["order_id", "truck_brand_name", "order_ts", "price"])
    return (lines.groupBy("truck_brand_name",
                          F.trunc("order_ts", "month").alias("month"))
            .agg(F.countDistinct("order_id").alias("nb_orders"),
                 F.count(F.lit(1)).alias("nb_lines"),
                 F.sum("price").alias("revenue")))


def truck_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, quantity and line revenue per truck and day (a truck's city
    depends on the truck alone, so it is a grouping column)."""
    prepare(spark)
    lines = marts.order_lines(
        spark, _line_tables(spark, data_dir), members=False,
        columns=["order_id", "truck_id", "order_ts", "primary_city", "quantity", "price"])
    return (lines.groupBy("truck_id", F.to_date("order_ts").alias("date"), "primary_city")
            .agg(F.countDistinct("order_id").alias("nb_orders"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("price").alias("revenue"))
            .select("truck_id", "date", "primary_city", "nb_orders", "quantity", "revenue"))


# ------------------------------------------------------------ single-table order queries

def served_delay_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole seconds from taking to serving each order."""
    orders = unique_orders(_orders(spark, data_dir), ["order_id", "order_ts", "served_ts"])
    served = F.try_to_timestamp(F.col("served_ts"), F.lit(SERVED_FORMAT)).cast("timestamp_ntz")
    return (orders.select("order_id", "order_ts", served.alias("served_at"))
            .withColumn("delay_seconds",
                        F.timestamp_diff("SECOND", F.col("order_ts"), F.col("served_at"))))


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's amount against the exact sum of its line prices."""
    headers, details = _orders(spark, data_dir), catalog.read_table(spark, data_dir, "order_detail")
    parts = shuffle_parts(headers, details)
    orders = unique_orders(headers, ["order_id", "order_amount"], parts)
    lines = unique_lines(details.select("order_id", "order_detail_id", "price"), parts)
    totals = lines.groupBy("order_id").agg(F.sum("price").alias("line_total"))
    return (orders.join(totals, "order_id", "left")
            .withColumn("gap", F.abs(F.col("order_amount") - F.col("line_total"))
                        .cast("decimal(38,4)"))
            .select("order_id", "order_amount", "line_total", "gap"))


def order_preview_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` order headers, for a quick look after a load."""
    return _orders(spark, data_dir).limit(n)


def orders_without_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer id is null or names no loyalty member."""
    orders = unique_orders(_orders(spark, data_dir),
                           ["order_id", "customer_id", "order_ts", "order_total"])
    members = catalog.read_table(spark, data_dir, "customer_loyalty").select("customer_id")
    return (left_join_nullable(orders, members.withColumnRenamed("customer_id", "member_id"),
                               "customer_id", "member_id", spread="order_id", how="left_anti")
            .select("order_id", "customer_id", "order_ts", "order_total"))


def orders_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per location, the float order location id matched
    to the integer location id only when numerically equal.  Orders are
    counted per location id first; names are added to the counts."""
    orders = _orders(spark, data_dir).select("order_id", "location_id")
    locations = catalog.read_table(spark, data_dir, "locations") \
        .select(F.col("location_id").alias("loc_id"), "location", "city")
    ids = broadcast_if_small(locations.select("loc_id"))
    matched = orders.join(ids, orders.location_id == ids.loc_id.cast("double"))
    counts = matched.groupBy("loc_id").agg(F.countDistinct("order_id").alias("nb_orders"))
    return (counts.join(locations, "loc_id")
            .select(F.col("loc_id").alias("location_id"), "location", "city", "nb_orders"))


def order_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order time."""
    return _orders(spark, data_dir).agg(F.min("order_ts").alias("min_order_ts"),
                                        F.max("order_ts").alias("max_order_ts"))


def create_empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty load target with order_header's columns, order and types
    (created from the schema alone; no data is read)."""
    schema = _orders(spark, data_dir).schema
    ns = _scratch_namespace(spark, "create_empty_like")
    catalog.create_table(spark, f"{ns}.order_header_target", schema)
    return spark.table(f"{ns}.order_header_target")


def retention_cutoff(orders: DataFrame, days: int = 180):
    """The newest order time minus ``days`` calendar days, as a scalar column."""
    newest = orders.select(F.max("order_ts")).scalar()
    return F.timestamp_add("DAY", F.lit(-days), newest)


def delete_old_orders(spark: SparkSession, table: str, days: int = 180) -> DataFrame:
    """The retention procedure: delete orders more than ``days`` older than
    the newest order (not than today); rows at the cutoff and rows without a
    time stay."""
    old = F.col("order_ts") < retention_cutoff(spark.table(table), days)
    if spark.table(table).where(old).isEmpty():
        return spark.table(table)  # nothing to rewrite
    return upkeep.delete_rows(spark, table, old)


def stored_orders(spark: SparkSession, orders: DataFrame, job: str) -> SlicedTable:
    """``orders`` as a sliced table, by month and order id."""
    table = SlicedTable(spark, f"{_scratch_namespace(spark, job)}.order_header", "order_id", "order_ts")
    table.create(orders.schema).append(orders)
    return table


def expire_orders(table: SlicedTable, days: int = 180) -> int:
    """The retention procedure on a sliced table: months before the cutoff are
    dropped unread, and only the cutoff's own month is rewritten.  Returns how
    many partitions changed."""
    newest = table.newest()
    return 0 if newest is None else table.delete_before(newest - datetime.timedelta(days=days))


def order_retention_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders and run the retention procedure twice; the second run
    finds nothing left to delete."""
    table = stored_orders(spark, _orders(spark, data_dir), "order_retention")
    expire_orders(table)
    expire_orders(table)
    return table.rows()


def latest_order_before_cutoff(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Newest order time, the retention cutoff and the latest order before it."""
    orders = _orders(spark, data_dir)
    cutoff = retention_cutoff(orders, days)
    before = orders.where(F.col("order_ts") < cutoff).select(F.max("order_ts")).scalar()
    return orders.agg(F.max("order_ts").alias("max_ts")).select(
        "max_ts", F.timestamp_add("DAY", F.lit(-days), F.col("max_ts")).alias("cutoff_ts"),
        before.alias("latest_before_cutoff"))


# ------------------------------------------------------------ per-truck and franchise reports

def monthly_settlement(orders: DataFrame, owners: DataFrame, credited: str) -> DataFrame:
    """Sales per month of the franchisee who held the truck at the time of each order.

    ``owners`` is a history of ``franchise_id`` per ``truck_id``.  The orders
    are stored with their owner in table ``credited``; orders of trucks
    without one drop out.
    """
    matched = with_version(orders.select("order_id", "truck_id", "order_ts", "order_total"), owners,
                           "truck_id", "order_ts")
    stored = catalog.save_table(matched.where("version is not null").select(
        F.col("version.franchise_id").alias("franchise_id"), "order_id", "truck_id", "order_ts", "order_total"), credited)
    month = F.trunc("order_ts", "month").alias("month")
    per_truck = stored.groupBy("franchise_id", month, "truck_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("sales"))
    return per_truck.groupBy("franchise_id", "month").agg(
        F.count(F.lit(1)).alias("nb_trucks"), F.sum("orders").cast("bigint").alias("nb_orders"),
        F.sum("sales").cast("decimal(38,4)").alias("total_sales"))


def franchise_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks with orders, orders and sales per franchisee.

    Orders are reduced per (franchise, truck) first, so the distinct truck
    count needs no expansion of the rows and a busy truck adds one row.
    """
    orders = unique_orders(_orders(spark, data_dir), ["order_id", "truck_id", "order_total"])
    trucks = broadcast_if_small(
        catalog.read_table(spark, data_dir, "truck").select("truck_id", "franchise_id"))
    franchises = broadcast_if_small(catalog.read_table(spark, data_dir, "franchise")
                                    .select("franchise_id", "first_name", "last_name"))
    per_truck = (orders.join(trucks, "truck_id")
                 .groupBy("franchise_id", "truck_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("sales")))
    per_franchise = per_truck.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("nb_trucks"),
        F.sum("orders").cast("bigint").alias("nb_orders"),
        F.sum("sales").cast("decimal(38,4)").alias("total_sales"))
    return (per_franchise.join(franchises, "franchise_id")
            .select("franchise_id", "first_name", "last_name", "nb_trucks", "nb_orders",
                    "total_sales"))


def truck_customer_reach_approx(spark: SparkSession, data_dir: str,
                                relative_error: float = 0.01) -> DataFrame:
    """Exact distinct orders and an approximate distinct member count per
    truck.

    The two are computed apart and joined on the (small) per-truck results:
    the member estimate is a HyperLogLog++ sketch merged per truck, while
    the exact order count groups by (truck, order) first.  Computed together,
    Spark would carry a sketch for every (truck, order) pair.
    """
    orders = _orders(spark, data_dir)
    exact = (orders.select("truck_id", "order_id").distinct()
             .groupBy("truck_id").agg(F.count(F.lit(1)).alias("nb_orders")))
    estimate = orders.groupBy("truck_id").agg(
        F.approx_count_distinct("customer_id", relative_error).alias("approx_customers"))
    return exact.join(estimate, "truck_id").select("truck_id", "nb_orders", "approx_customers")


def order_total_quantiles_approx(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile order total per truck
    (mergeable quantile summaries; rank error at most n / accuracy)."""
    orders = unique_orders(_orders(spark, data_dir), ["order_id", "truck_id", "order_total"]) \
        .where(F.col("order_total").isNotNull())
    return orders.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("order_total", 0.5, accuracy).alias("p50"),
        F.percentile_approx("order_total", 0.9, accuracy).alias("p90"))


# ------------------------------------------------------------ catalog upkeep over the raw tables

def table_storage_report(spark: SparkSession, data_dir: str, pattern: str = "order%") -> DataFrame:
    """Rows, files and bytes of the tables whose name matches ``pattern``."""
    prepare(spark)
    ns = _scratch_namespace(spark, "storage")
    marts.register_external(spark, data_dir, ns,
                            names=["order_header", "order_detail", "menu", "truck"])
    return upkeep.storage_report(spark, ns, pattern)


def database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every table of the raw point-of-sale namespace into a new one
    and report each copy's row count."""
    prepare(spark)
    token = run_token()
    work = run_dir(spark, "database_copy")
    raw_ns = catalog.create_namespace(spark, f"raw_pos_{token}", f"{work}/raw_pos.db")
    marts.register_external(spark, data_dir, raw_ns)
    copy_ns = f"raw_pos_copy_{token}"
    names = upkeep.copy_namespace(spark, raw_ns, copy_ns, f"{work}/raw_pos_copy.db")
    return upkeep.row_counts(spark, {n: f"{copy_ns}.{n}" for n in names})


# ------------------------------------------------------------ expected results as SQL (DuckDB dialect)

_ORDER_LINES_FROM = """
FROM (SELECT DISTINCT * FROM order_detail) od
JOIN (SELECT DISTINCT * FROM order_header) oh ON od.order_id = oh.order_id
JOIN menu m ON od.menu_item_id = m.menu_item_id
JOIN truck t ON oh.truck_id = t.truck_id
JOIN franchise f ON t.franchise_id = f.franchise_id
JOIN locations l ON oh.location_id = l.location_id
"""

HARMONIZED_ORDERS_SQL = """
SELECT oh.order_id, oh.truck_id, oh.order_ts, od.order_detail_id, od.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country,
       t.franchise_flag, t.franchise_id, f.first_name AS franchisee_first_name,
       f.last_name AS franchisee_last_name, l.location_id, cl.customer_id, cl.first_name,
       cl.last_name, cl.e_mail, cl.phone_number, cl.children_count, cl.gender,
       cl.marital_status, od.menu_item_id, m.menu_item_name, od.quantity, od.unit_price,
       od.price, oh.order_amount, oh.order_tax_amount, oh.order_discount_amount, oh.order_total
""" + _ORDER_LINES_FROM + """
LEFT JOIN customer_loyalty cl ON oh.customer_id = cl.customer_id
"""

ANALYTICS_ORDERS_SQL = (
    "SELECT CAST(order_ts AS DATE) AS date, * FROM (" + HARMONIZED_ORDERS_SQL + ")")

CUSTOMER_LOYALTY_METRICS_SQL = """
SELECT cl.customer_id, cl.city, cl.country, cl.first_name, cl.last_name, cl.phone_number,
       cl.e_mail, sum(oh.order_total) AS total_sales,
       list_sort(list(DISTINCT oh.location_id) FILTER (WHERE oh.location_id IS NOT NULL))
         AS visited_location_ids_array
FROM customer_loyalty cl JOIN (SELECT DISTINCT * FROM order_header) oh
  ON cl.customer_id = oh.customer_id
GROUP BY ALL
"""

DISTINCT_CITIES_SQL = ("SELECT DISTINCT t.primary_city " + _ORDER_LINES_FROM
                       + " ORDER BY 1 NULLS LAST")

BRAND_MONTHLY_SALES_SQL = """
SELECT m.truck_brand_name, CAST(date_trunc('month', oh.order_ts) AS DATE) AS month,
       count(DISTINCT oh.order_id) AS nb_orders, count(*) AS nb_lines,
       sum(od.price) AS revenue
""" + _ORDER_LINES_FROM + " GROUP BY ALL"

TRUCK_DAILY_SALES_SQL = """
SELECT oh.truck_id, CAST(oh.order_ts AS DATE) AS date, any_value(t.primary_city) AS primary_city,
       count(DISTINCT oh.order_id) AS nb_orders, sum(od.quantity) AS quantity,
       sum(od.price) AS revenue
""" + _ORDER_LINES_FROM + " GROUP BY 1, 2"

SERVED_DELAY_SECONDS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_ts, served_ts FROM order_header),
p AS (SELECT order_id, order_ts,
             CASE WHEN regexp_full_match(served_ts,
                         '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                  THEN TRY_CAST(served_ts AS TIMESTAMP) END AS served_at
      FROM o)
SELECT order_id, order_ts, served_at,
       CAST(trunc((epoch_us(served_at) - epoch_us(order_ts)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM p
"""

ORDER_TOTAL_RECONCILE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_amount FROM order_header),
l AS (SELECT order_id, sum(price) AS line_total FROM (SELECT DISTINCT * FROM order_detail)
      GROUP BY order_id)
SELECT o.order_id, o.order_amount, l.line_total,
       CAST(abs(o.order_amount - l.line_total) AS DECIMAL(38,4)) AS gap
FROM o LEFT JOIN l ON o.order_id = l.order_id
"""

ORDERS_WITHOUT_MEMBER_SQL = """
SELECT DISTINCT order_id, customer_id, order_ts, order_total FROM order_header oh
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_loyalty cl WHERE cl.customer_id = oh.customer_id)
"""

ORDERS_PER_LOCATION_SQL = """
SELECT l.location_id, l.location, l.city, count(DISTINCT oh.order_id) AS nb_orders
FROM order_header oh JOIN locations l ON oh.location_id = l.location_id
GROUP BY ALL
"""

ORDER_TIME_RANGE_SQL = """
SELECT min(order_ts) AS min_order_ts, max(order_ts) AS max_order_ts FROM order_header
"""

CREATE_EMPTY_LIKE_SQL = "SELECT * FROM order_header LIMIT 0"

ORDER_RETENTION_DELETE_SQL = """
SELECT * FROM order_header
WHERE order_ts IS NULL
   OR order_ts >= (SELECT max(order_ts) - INTERVAL 180 DAY FROM order_header)
"""

LATEST_ORDER_BEFORE_CUTOFF_SQL = """
WITH m AS (SELECT max(order_ts) AS max_ts FROM order_header)
SELECT max_ts, max_ts - INTERVAL 180 DAY AS cutoff_ts,
       (SELECT max(order_ts) FROM order_header WHERE order_ts < max_ts - INTERVAL 180 DAY)
         AS latest_before_cutoff
FROM m
"""

FRANCHISE_SALES_SUMMARY_SQL = """
SELECT f.franchise_id, f.first_name, f.last_name, count(DISTINCT oh.truck_id) AS nb_trucks,
       count(DISTINCT oh.order_id) AS nb_orders, sum(oh.order_total) AS total_sales
FROM (SELECT DISTINCT * FROM order_header) oh
JOIN truck t ON oh.truck_id = t.truck_id
JOIN franchise f ON t.franchise_id = f.franchise_id
GROUP BY ALL
"""

TABLE_STORAGE_REPORT_ROWS_SQL = """
SELECT 'order_detail' AS table_name, count(*) AS row_count FROM order_detail
UNION ALL SELECT 'order_header', count(*) FROM order_header
"""

DATABASE_COPY_SQL = """
SELECT 'country' AS table_name, count(*) AS nb FROM country
UNION ALL SELECT 'customer_loyalty', count(*) FROM customer_loyalty
UNION ALL SELECT 'franchise', count(*) FROM franchise
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'order_detail', count(*) FROM order_detail
UNION ALL SELECT 'order_header', count(*) FROM order_header
UNION ALL SELECT 'truck', count(*) FROM truck
"""

ORDER_PREVIEW_LIMIT_SQL = None  # which rows appear is not fixed


def order_channel_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per day and order channel (a null channel is its own
    group); repeated order rows count once."""
    orders = unique_orders(_orders(spark, data_dir),
                           ["order_id", "order_ts", "order_channel", "order_total"])
    return (orders.groupBy(F.to_date("order_ts").alias("date"), "order_channel")
            .agg(F.count(F.lit(1)).alias("nb_orders"), F.sum("order_total").alias("sales")))


ORDER_CHANNEL_DAILY_MIX_SQL = """
SELECT CAST(order_ts AS DATE) AS date, order_channel, count(*) AS nb_orders,
       sum(order_total) AS sales
FROM (SELECT DISTINCT order_id, order_ts, order_channel, order_total FROM order_header)
GROUP BY ALL
"""


def loyalty_member_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order of a loyalty member: the member's previous order time
    and the calendar days since it (null for a member's first order).

    Orders are ordered by time, then order id.  One member places a large
    share of orders, so the previous order is found by a range-partitioned
    lag (``previous_row``) rather than a window holding each member whole.
    """
    orders = unique_orders(_orders(spark, data_dir), ["order_id", "customer_id", "order_ts"]) \
        .where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    members = catalog.read_table(spark, data_dir, "customer_loyalty").select("customer_id")
    member_orders = orders.join(members, "customer_id", "left_semi")
    lagged = previous_row(member_orders, "customer_id", ["order_ts", "order_id"], ["order_ts"])
    return lagged.select(
        "customer_id", "order_id", "order_ts",
        F.col("previous_order_ts"),
        F.datediff(F.to_date("order_ts"), F.to_date("previous_order_ts")).cast("bigint")
        .alias("days_since_previous"))


LOYALTY_MEMBER_ORDER_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_ts FROM order_header
  WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM customer_loyalty)),
l AS (
  SELECT customer_id, order_id, order_ts,
         lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id)
           AS previous_order_ts
  FROM o)
SELECT customer_id, order_id, order_ts, previous_order_ts,
       date_diff('day', CAST(previous_order_ts AS DATE), CAST(order_ts AS DATE))
         AS days_since_previous
FROM l
"""


def truck_location_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and day of the order-line view: distinct locations served
    and distinct loyalty members served.

    Every order gives two visitors of its truck and day, its location and its
    member.  Distinct visitors are found once and then counted by kind, so the
    order lines are read and joined only once.  Lines are reduced to orders
    where the join leaves them, before anything else moves.
    """
    prepare(spark)
    tables = _line_tables(spark, data_dir)
    orders = marts.order_lines(spark, tables, columns=["order_id", "truck_id", "order_ts", "location_id",
                                                       "customer_id"]).distinct()
    seen = (orders.select("truck_id", F.to_date("order_ts").alias("date"),
                          F.posexplode(F.array("location_id", "customer_id")).alias("kind", "visitor"))
            .repartition(*marts.line_parts(spark, tables), "truck_id", "date", "kind", "visitor").distinct())
    return seen.groupBy("truck_id", "date").agg(
        F.count(F.when(F.col("kind") == 0, F.col("visitor"))).alias("nb_locations"),
        F.count(F.when(F.col("kind") == 1, F.col("visitor"))).alias("nb_members"))


TRUCK_LOCATION_DAILY_REACH_SQL = """
WITH v AS (
  SELECT oh.truck_id, CAST(oh.order_ts AS DATE) AS date, l.location_id, cl.customer_id
""" + _ORDER_LINES_FROM + """
  LEFT JOIN customer_loyalty cl ON oh.customer_id = cl.customer_id)
SELECT truck_id, date, count(DISTINCT location_id) AS nb_locations,
       count(DISTINCT customer_id) AS nb_members
FROM v GROUP BY truck_id, date
"""


def member_brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loyalty member: total spend, the spend on their favourite brand and
    its share.  Lines are summed per order and brand where the join leaves
    them, then dealt by member once for all that follows."""
    prepare(spark)
    tables = _line_tables(spark, data_dir)
    lines = marts.order_lines(spark, tables, columns=["order_id", "customer_id", "truck_brand_name", "price"])
    parts = marts.line_parts(spark, tables)
    spend = (lines.where(F.col("customer_id").isNotNull())
             .groupBy("order_id", "customer_id", "truck_brand_name").agg(F.sum("price").alias("price"))
             .repartition(*parts, "customer_id")
             .groupBy("customer_id", "truck_brand_name").agg(F.sum("price").alias("spend")))
    members = (catalog.read_table(spark, data_dir, "customer_loyalty").select("customer_id", "favourite_brand")
               .repartition(*parts, "customer_id"))
    favourite = F.when(F.col("truck_brand_name") == F.col("favourite_brand"), F.col("spend"))
    money = "decimal(38,4)"
    totals = (members.join(spend, "customer_id", "left").groupBy("customer_id", "favourite_brand")
              .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(money).alias("total_spend"),
                   F.coalesce(F.sum(favourite), F.lit(0)).cast(money).alias("favourite_spend")))
    share = F.col("favourite_spend").cast("double") / F.col("total_spend").cast("double")
    return totals.withColumn("favourite_share", F.when(
        F.col("favourite_brand").isNotNull() & (F.col("total_spend") != 0), share))


MEMBER_BRAND_LOYALTY_SQL = """
WITH v AS (
  SELECT oh.customer_id, m.truck_brand_name AS brand, od.price
""" + _ORDER_LINES_FROM + """),
s AS (
  SELECT c.customer_id, c.favourite_brand,
         CAST(coalesce(sum(v.price), 0) AS DECIMAL(38,4)) AS total_spend,
         CAST(coalesce(sum(v.price) FILTER (v.brand = c.favourite_brand), 0) AS DECIMAL(38,4))
           AS favourite_spend
  FROM customer_loyalty c LEFT JOIN v ON v.customer_id = c.customer_id GROUP BY ALL)
SELECT *, CASE WHEN favourite_brand IS NOT NULL AND total_spend <> 0
               THEN CAST(favourite_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) END AS favourite_share
FROM s
"""


def lines_with_missing_tables(lines: DataFrame, headers: DataFrame, menu: DataFrame, trucks: DataFrame,
                              franchises: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct sale lines with ``missing_tables``: the tables in which the
    order-line view finds no match for them; empty for lines it keeps.

    A reference is tested only where the row that holds it exists.  Orders are
    tested before the lines join them, once for all of their lines.
    """
    def known(df: DataFrame, column: str, found: str) -> DataFrame:
        return broadcast_if_small(df.select(F.col(column), F.lit(True).alias(found)).distinct())

    def missing(found: str, table: str):
        return F.when(F.col(found).isNull(), F.lit(table))

    owners = broadcast_if_small(trucks.select("truck_id", "franchise_id")
                                .join(known(franchises, "franchise_id", "has_franchise"),
                                      "franchise_id", "left")
                                .select("truck_id", F.lit(True).alias("has_truck"), "has_franchise"))
    places = known(locations.select(F.col("location_id").cast("double")), "location_id", "has_location")
    no_franchise = F.when(F.col("has_truck"), missing("has_franchise", "franchise"))
    orders = (unique_orders(headers, ["truck_id", "location_id"]).join(owners, "truck_id", "left")
              .join(places, "location_id", "left")
              .select("order_id", F.array_compact(F.array(
                  missing("has_truck", "truck"), no_franchise, missing("has_location", "locations")))
                  .alias("order_misses")))
    own = F.array_compact(F.array(missing("order_misses", "order_header"), missing("has_item", "menu")))
    return (unique_lines(lines).join(known(menu, "menu_item_id", "has_item"), "menu_item_id", "left")
            .join(orders, "order_id", "left")
            .select(*[lines[c] for c in lines.columns if c not in ("order_id", "menu_item_id")],
                    "order_id", "menu_item_id",
                    F.concat(own, F.coalesce("order_misses", F.array().cast("array<string>")))
                    .alias("missing_tables")))


def order_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sale lines into a table of those the order-line view keeps and
    one of those it drops, with the reason; return the dropped ones.

    Both tables lie over one partitioned write, so the lines are joined once.
    """
    prepare(spark)
    tables = {n: catalog.read_table(spark, data_dir, n)
              for n in ("order_detail", "order_header", "menu", "truck", "franchise", "locations")}
    judged = lines_with_missing_tables(*tables.values())
    ns = _scratch_namespace(spark, "order_line_quarantine")
    folder = catalog.new_location(spark, f"{ns}.judged_lines")
    (judged.withColumn("kept", F.size("missing_tables") == 0)
     .write.partitionBy("kept").parquet(folder))
    for name, kept, columns in (("kept_lines", "true", tables["order_detail"].columns),
                                ("quarantined_lines", "false", judged.columns)):
        ddl = ", ".join(f"{catalog.quote(c)} {judged.schema[c].dataType.simpleString()}" for c in columns)
        spark.sql(f"CREATE TABLE {catalog.quote(f'{ns}.{name}')} ({ddl}) USING parquet "
                  f"LOCATION '{folder}/kept={kept}'")
    return spark.table(f"{ns}.quarantined_lines").select(
        "order_detail_id", "order_id", "menu_item_id", "price", "missing_tables")


ORDER_LINE_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_detail), h AS (SELECT DISTINCT * FROM order_header),
r AS (
  SELECT d.order_detail_id, d.order_id, d.menu_item_id, d.price,
         list_filter([CASE WHEN h.order_id IS NULL THEN 'order_header' END,
                      CASE WHEN m.menu_item_id IS NULL THEN 'menu' END,
                      CASE WHEN h.order_id IS NOT NULL AND t.truck_id IS NULL THEN 'truck' END,
                      CASE WHEN t.truck_id IS NOT NULL AND f.franchise_id IS NULL THEN 'franchise' END,
                      CASE WHEN h.order_id IS NOT NULL AND l.location_id IS NULL THEN 'locations' END],
                     lambda x: x IS NOT NULL) AS missing_tables
  FROM d LEFT JOIN h ON d.order_id = h.order_id
    LEFT JOIN menu m ON d.menu_item_id = m.menu_item_id
    LEFT JOIN truck t ON h.truck_id = t.truck_id
    LEFT JOIN franchise f ON t.franchise_id = f.franchise_id
    LEFT JOIN locations l ON h.location_id = CAST(l.location_id AS DOUBLE))
SELECT * FROM r WHERE len(missing_tables) > 0
"""
