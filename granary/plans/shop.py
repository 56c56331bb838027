"""Web-shop raw layer: CSV loads with load-time defaults, and payments per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import prepare, run_dir, run_token
from granary.sources import catalog, loads
from granary.sources.stage import prefix_glob, unload

# Declared raw-layer tables; load-time columns default to the load's time.
SHOP_TABLES_DDL = {
    "raw_customers": "id BIGINT, first_name STRING, last_name STRING",
    "raw_orders": "id BIGINT, user_id BIGINT, order_date DATE, status STRING, "
                  "_etl_loaded_at TIMESTAMP_NTZ DEFAULT localtimestamp()",
    "raw_payment": "id BIGINT, orderid BIGINT, paymentmethod STRING, status STRING, "
                   "amount BIGINT, created DATE, _batched_at TIMESTAMP_NTZ DEFAULT localtimestamp()",
}
LOAD_TIME_COLUMN = {"raw_orders": "_etl_loaded_at", "raw_payment": "_batched_at"}


def load_shop_files(spark: SparkSession, namespace: str, stage: str) -> dict[str, str]:
    """Create the three raw tables and load each headed CSV entry
    ``<stage>/<table>*`` into the file's listed columns."""
    tables = {}
    for name, ddl in SHOP_TABLES_DDL.items():
        full = catalog.create_table_ddl(spark, f"{namespace}.{name}", ddl)
        file_cols = [c for c in spark.table(full).columns if c != LOAD_TIME_COLUMN.get(name)]
        loads.load_csv_columns(spark, full, prefix_glob(stage, name), file_cols)
        tables[name] = full
    return tables


def _load_staged(spark: SparkSession, data_dir: str, job: str) -> dict[str, str]:
    """Stage the shop tables as headed CSV and load them into a new namespace."""
    prepare(spark)
    work = run_dir(spark, job)
    stage = f"{work}/stage"
    for name in SHOP_TABLES_DDL:
        unload(catalog.read_table(spark, data_dir, name), stage, f"{name}.csv", "csv",
               header="true")
    ns = catalog.create_namespace(spark, f"shop_raw_{run_token()}", f"{work}/shop_raw.db")
    return load_shop_files(spark, ns, stage)


def shop_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged shop files; report rows and the number of distinct load
    times per table."""
    tables = _load_staged(spark, data_dir, "shop_raw_load")
    parts = []
    for name, full in tables.items():
        t = spark.table(full)
        load_times = (F.countDistinct(LOAD_TIME_COLUMN[name]) if name in LOAD_TIME_COLUMN
                      else F.lit(0).cast("bigint"))
        parts.append(t.agg(F.count(F.lit(1)).alias("nb"), load_times.alias("nb_load_times"))
                     .select(F.lit(name).alias("table_name"), "nb", "nb_load_times"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SHOP_RAW_LOAD_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS nb, 0 AS nb_load_times FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*), 1 FROM raw_orders
UNION ALL SELECT 'raw_payment', count(*), 1 FROM raw_payment
"""


def order_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per shop order: its payments and the successful amount in cents.

    Payments are de-duplicated and reduced to one row per order before the
    join, so an order with many payments costs one row in the shuffle.
    """
    # Copies share their id, so the distinct rows of these columns are the
    # distinct payments (a hash aggregation, no per-row sort).
    per_order = (payments.select("id", "orderid", "status", "amount").distinct()
                 .groupBy("orderid")
                 .agg(F.count(F.lit(1)).alias("nb_payments"),
                      F.sum(F.when(F.col("status") == "success", F.col("amount")).otherwise(0))
                      .alias("amount_paid")))
    return (orders.join(per_order, orders.id == per_order.orderid, "left")
            .select(F.col("id").alias("order_id"), "user_id", "order_date", "status",
                    F.coalesce("nb_payments", F.lit(0)).cast("bigint").alias("nb_payments"),
                    F.coalesce("amount_paid", F.lit(0)).cast("bigint").alias("amount_paid")))


def shop_order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return order_payment_totals(catalog.read_table(spark, data_dir, "raw_orders"),
                                catalog.read_table(spark, data_dir, "raw_payment"))


SHOP_ORDER_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM raw_payment)
SELECT o.id AS order_id, o.user_id, o.order_date, o.status, count(p.id) AS nb_payments,
       CAST(coalesce(sum(CASE WHEN p.status = 'success' THEN p.amount ELSE 0 END), 0) AS BIGINT)
         AS amount_paid
FROM raw_orders o LEFT JOIN p ON p.orderid = o.id
GROUP BY ALL
"""


def build_shop_marts(spark: SparkSession, tables: dict[str, str]) -> dict[str, str]:
    """Write the order and customer marts beside the raw tables, and orders
    without a customer and payments without an order to tables of their own."""
    customers, orders, payments = (spark.table(tables[n])
                                   for n in ("raw_customers", "raw_orders", "raw_payment"))
    namespace = tables["raw_orders"].rpartition(".")[0]
    made = {n: f"{namespace}.{n}" for n in ("orphaned_orders", "orphaned_payments", "order_mart",
                                            "customer_mart")}
    known = orders.join(customers, orders.user_id == customers.id, "left_semi")
    catalog.save_table(orders.join(customers, orders.user_id == customers.id, "left_anti"),
                       made["orphaned_orders"])
    catalog.save_table(payments.distinct().join(orders, payments.orderid == orders.id, "left_anti"),
                       made["orphaned_payments"])
    mart = catalog.save_table(order_payment_totals(known, payments), made["order_mart"])
    per_customer = mart.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("latest_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("amount_paid").alias("amount"))
    catalog.save_table(
        customers.join(per_customer, customers.id == per_customer.user_id, "left").select(
            F.col("id").alias("customer_id"), "first_name", "last_name", "first_order_date",
            "latest_order_date", F.coalesce("orders", F.lit(0)).alias("nb_orders"),
            F.coalesce("amount", F.lit(0)).alias("lifetime_amount")), made["customer_mart"])
    return made


def shop_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web-shop job end to end: load the raw files, set orphans aside,
    build the marts and return one row per customer."""
    tables = _load_staged(spark, data_dir, "shop_warehouse_job")
    return spark.table(build_shop_marts(spark, tables)["customer_mart"])


SHOP_WAREHOUSE_JOB_SQL = """
WITH paid AS (
  SELECT orderid, sum(amount) AS amount
  FROM (SELECT DISTINCT * FROM raw_payment) WHERE status = 'success' GROUP BY orderid)
SELECT c.id AS customer_id, c.first_name, c.last_name, min(o.order_date) AS first_order_date,
       max(o.order_date) AS latest_order_date, count(o.id) AS nb_orders,
       CAST(coalesce(sum(p.amount), 0) AS BIGINT) AS lifetime_amount
FROM raw_customers c LEFT JOIN raw_orders o ON o.user_id = c.id LEFT JOIN paid p ON p.orderid = o.id
GROUP BY c.id, c.first_name, c.last_name
"""
