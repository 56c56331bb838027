"""Truck queries: lookups, ages, copies and per-country object arrays."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import upkeep
from granary.session import prepare, run_dir, run_token
from granary.sources import catalog, loads

TRUCK_COLUMNS = ["truck_id", "menu_type_id", "primary_city", "region", "iso_region", "country",
                 "iso_country_code", "franchise_flag", "year", "make", "model", "ev_flag",
                 "franchise_id", "truck_opening_date"]


def _trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return catalog.read_table(spark, data_dir, "truck")


def trucks_per_country_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck country: the number of trucks and all truck rows as one
    JSON array of objects ordered by truck_id (``ARRAY_AGG(OBJECT_CONSTRUCT(*))``);
    null fields are kept as JSON null."""
    trucks = _trucks(spark, data_dir)
    rows = F.struct(*[F.col(c) for c in trucks.columns])
    return (trucks.groupBy("country")
            .agg(F.count(F.lit(1)).alias("nb"),
                 F.sort_array(F.collect_list(rows)).alias("rows"))
            .select("country", "nb",
                    F.to_json("rows", {"ignoreNullFields": "false"}).alias("trucks")))


TRUCKS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS nb, CAST(to_json(list(t ORDER BY truck_id)) AS VARCHAR) AS trucks
FROM truck t GROUP BY country
"""


def truck_franchise_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks of one franchisee, found by lower-cased first and last name
    (the check uses franchise 2's names)."""
    trucks = _trucks(spark, data_dir)
    franchise = catalog.read_table(spark, data_dir, "franchise")
    who = franchise.where(F.col("franchise_id") == 2) \
        .select(F.lower("first_name"), F.lower("last_name")).first()
    return franchise_trucks(trucks, franchise, who[0], who[1])


def franchise_trucks(trucks: DataFrame, franchise: DataFrame, first: str, last: str) -> DataFrame:
    """``lower(first_name) = first AND lower(last_name) = last`` over trucks
    joined to their franchise; spaces and accents must match."""
    f = franchise.select("franchise_id", F.col("first_name").alias("franchisee_first_name"),
                         F.col("last_name").alias("franchisee_last_name"))
    return (trucks.join(f, "franchise_id")
            .where((F.lower("franchisee_first_name") == F.lit(first))
                   & (F.lower("franchisee_last_name") == F.lit(last)))
            .select(*TRUCK_COLUMNS, "franchisee_first_name", "franchisee_last_name"))


TRUCK_FRANCHISE_LOOKUP_SQL = """
SELECT t.*, f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name
FROM truck t JOIN franchise f ON t.franchise_id = f.franchise_id
WHERE lower(f.first_name) = (SELECT lower(first_name) FROM franchise WHERE franchise_id = 2)
  AND lower(f.last_name) = (SELECT lower(last_name) FROM franchise WHERE franchise_id = 2)
"""


def truck_ages(trucks: DataFrame, today: datetime.date | None = None) -> DataFrame:
    """Each truck's age: the calendar year of ``today`` (the current date
    when not given) minus its model year."""
    now = F.lit(today) if today is not None else F.current_date()
    return trucks.select("truck_id", "year", "make", "model",
                         (F.year(now) - F.col("year")).cast("bigint").alias("truck_age"))


def truck_age_report(spark: SparkSession, data_dir: str,
                     today: datetime.date = datetime.date(2025, 6, 30)) -> DataFrame:
    """Truck ages on a fixed date, so the report is reproducible."""
    return truck_ages(_trucks(spark, data_dir), today)


TRUCK_AGE_REPORT_SQL = """
SELECT truck_id, year, make, model, 2025 - year AS truck_age FROM truck
"""


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent, lasting copy of the truck table."""
    prepare(spark)
    work = run_dir(spark, "table_copy")
    ns = catalog.create_namespace(spark, f"dev_{run_token()}", f"{work}/dev.db")
    source = f"{ns}.truck"
    spark.sql(f"CREATE TABLE {source} USING parquet "
              f"LOCATION '{data_dir.rstrip('/')}/truck.parquet'")
    return upkeep.copy_table(spark, source, f"{ns}.truck_copy")


TABLE_COPY_SQL = "SELECT * FROM truck"


# New trucks as text and numbers, the way an INSERT statement gives them.
NEW_TRUCK = (900001, 3, "Velmora", "Ostrand", None, "Quillen", "QN", 0, "2024", "Torvik", "Haul 3",
             1, 1, "2024-02-29")
PARTLY_KNOWN_TRUCK = {"truck_id": 900002, "make": "Torvik", "year": 2023}


def truck_insert_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the truck table with two literal rows appended, one of them
    giving only some columns."""
    prepare(spark)
    work = run_dir(spark, "truck_insert_literals")
    ns = catalog.create_namespace(spark, f"trucks_{run_token()}", f"{work}/trucks.db")
    table = f"{ns}.truck"
    catalog.save_table(catalog.read_table(spark, data_dir, "truck"), table)
    loads.insert_values(spark, table, [NEW_TRUCK])
    return loads.insert_values(spark, table, [tuple(PARTLY_KNOWN_TRUCK.values())],
                               list(PARTLY_KNOWN_TRUCK))


TRUCK_INSERT_LITERALS_SQL = """
SELECT * FROM truck
UNION ALL SELECT 900001, 3, 'Velmora', 'Ostrand', NULL, 'Quillen', 'QN', 0, 2024, 'Torvik',
                 'Haul 3', 1, 1, DATE '2024-02-29'
UNION ALL SELECT 900002, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 2023, 'Torvik', NULL, NULL,
                 NULL, NULL
"""


def city_order_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: its population, trucks and orders, and orders per thousand
    inhabitants.

    Orders are counted per truck first, so a busy truck costs one row per task
    in the shuffle.  A population that is not a whole number is null.
    """
    prepare(spark)
    cities, trucks, headers = (catalog.read_table(spark, data_dir, t)
                               for t in ("country", "truck", "order_header"))
    per_truck = (headers.select("order_id", "truck_id").distinct()
                 .groupBy("truck_id").agg(F.count(F.lit(1)).alias("nb")))
    per_city = (trucks.join(per_truck, "truck_id", "left")
                .groupBy(F.col("primary_city").alias("city"), "country")
                .agg(F.count(F.lit(1)).alias("trucks"), F.sum("nb").alias("orders")))
    digits = F.regexp_replace("city_population", r"[,\s]", "")
    population = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
    return (cities.withColumn("population", population).join(per_city, ["city", "country"], "left")
            .select("city_id", "city", "country", "population",
                    F.coalesce("trucks", F.lit(0)).alias("nb_trucks"),
                    F.coalesce("orders", F.lit(0)).alias("nb_orders"))
            .withColumn("orders_per_1000", F.when(F.col("population") > 0, 1000 * F.col("nb_orders")
                                                  / F.col("population"))))


CITY_ORDER_DENSITY_SQL = """
WITH c AS (
  SELECT city_id, city, country, regexp_replace(city_population, '[,\\s]', '', 'g') AS digits
  FROM country),
o AS (
  SELECT t.primary_city, t.country, count(DISTINCT t.truck_id) AS trucks,
         count(DISTINCT oh.order_id) AS orders
  FROM truck t LEFT JOIN order_header oh ON oh.truck_id = t.truck_id GROUP BY ALL),
p AS (
  SELECT city_id, c.city, c.country,
         CASE WHEN regexp_full_match(digits, '[0-9]+') THEN CAST(digits AS BIGINT) END AS population,
         coalesce(trucks, 0) AS nb_trucks, coalesce(orders, 0) AS nb_orders
  FROM c LEFT JOIN o ON o.primary_city = c.city AND o.country = c.country)
SELECT *, CASE WHEN population > 0 THEN 1000 * nb_orders / population END AS orders_per_1000 FROM p
"""
