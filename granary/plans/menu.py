"""Menu queries: price functions, JSON health data, prompts, counts and upkeep.

The menu table carries a JSON text column with each item's health data; it
is dirty (SQL null, JSON ``null``, objects where arrays belong, ids as text),
so every reader here tolerates a missing or mis-shaped path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import scalar, text, variant
from granary.operators import upkeep
from granary.session import prepare, run_dir, run_token
from granary.sources import catalog

MENU_COLUMNS = ["menu_id", "menu_type_id", "menu_type", "truck_brand_name", "menu_item_id",
                "menu_item_name", "item_category", "item_subcategory", "cost_of_goods_usd",
                "sale_price_usd", "menu_item_health_metrics_obj"]


def _menu(spark: SparkSession, data_dir: str, view: str = "menu") -> DataFrame:
    prepare(spark)
    menu = catalog.read_table(spark, data_dir, "menu")
    menu.createOrReplaceTempView(view)
    return menu


# ------------------------------------------------------------ functions

def menu_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest sale price through the SQL functions
    ``max_menu_price()`` and ``min_menu_price()``."""
    _menu(spark, data_dir)
    scalar.register_price_functions(spark, "menu")
    return spark.sql("SELECT max_menu_price() AS max_price, min_menu_price() AS min_price")


MENU_PRICE_BOUNDS_SQL = """
SELECT CAST(max(sale_price_usd) AS DECIMAL(5,2)) AS max_price,
       CAST(min(sale_price_usd) AS DECIMAL(5,2)) AS min_price FROM menu
"""


def menu_price_converted(spark: SparkSession, data_dir: str, rate: str = "1.35") -> DataFrame:
    """The highest price times a currency rate, through
    ``max_menu_price_converted(rate)``."""
    _menu(spark, data_dir)
    scalar.register_price_functions(spark, "menu")
    return spark.sql(f"SELECT max_menu_price_converted({rate}BD) AS converted")


MENU_PRICE_CONVERTED_SQL = """
SELECT CAST(1.35 * max(sale_price_usd) AS DECIMAL(5,2)) AS converted FROM menu
"""


def winsorize_values(spark: SparkSession, data_dir: str, up_bound: int = 15,
                     low_bound: int = 4) -> DataFrame:
    """Each sale price clamped by the SQL function ``winsorize``."""
    _menu(spark, data_dir)
    scalar.register_winsorize(spark)
    return spark.sql(f"""
        SELECT menu_item_id, sale_price_usd,
               winsorize(sale_price_usd, {up_bound}, {low_bound}) AS winsorized
        FROM menu""")


WINSORIZE_VALUES_SQL = """
SELECT menu_item_id, sale_price_usd,
       CASE WHEN CAST(sale_price_usd AS DECIMAL(38,0)) > 15 THEN CAST(15 AS DECIMAL(38,0))
            WHEN CAST(sale_price_usd AS DECIMAL(38,0)) < 4 THEN CAST(4 AS DECIMAL(38,0))
            ELSE CAST(sale_price_usd AS DECIMAL(38,0)) END AS winsorized
FROM menu
"""


def menu_prices_below(spark: SparkSession, data_dir: str, ceiling: int = 10) -> DataFrame:
    """Items priced strictly below a ceiling, dearest first, through the
    table function ``menu_prices_below``."""
    _menu(spark, data_dir)
    scalar.register_price_table_functions(spark, "menu")
    return spark.sql(f"SELECT item, price FROM menu_prices_below({ceiling}) "
                     "ORDER BY price DESC")


MENU_PRICES_BELOW_SQL = """
SELECT menu_item_name AS item, CAST(sale_price_usd AS DECIMAL(38,0)) AS price
FROM menu WHERE sale_price_usd < 10 ORDER BY sale_price_usd DESC
"""


def menu_prices_above_filtered(spark: SparkSession, data_dir: str, floor: int = 10,
                               pattern: str = "%BOWL%") -> DataFrame:
    """Items priced strictly above a floor whose name matches a pattern in
    any case: the table function's output filtered by the caller."""
    _menu(spark, data_dir)
    scalar.register_price_table_functions(spark, "menu")
    return spark.sql(f"SELECT item, price FROM menu_prices_above({floor}) "
                     "WHERE item ILIKE :pattern ORDER BY price DESC", {"pattern": pattern})


MENU_PRICES_ABOVE_FILTERED_SQL = """
SELECT menu_item_name AS item, CAST(sale_price_usd AS DECIMAL(38,0)) AS price
FROM menu WHERE sale_price_usd > 10 AND menu_item_name ILIKE '%BOWL%'
ORDER BY sale_price_usd DESC
"""


# ------------------------------------------------------------ JSON health data

def health_value(menu: DataFrame) -> DataFrame:
    return menu.withColumn("health", variant.parse(F.col("menu_item_health_metrics_obj")))


def menu_variant_typeof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime type of each health value and of its metrics field."""
    menu = health_value(_menu(spark, data_dir))
    return menu.select(
        "menu_item_id",
        variant.type_name(F.col("health")).alias("obj_type"),
        variant.type_name(variant.field(F.col("health"), "$.menu_item_health_metrics"))
        .alias("metrics_type"))


MENU_VARIANT_TYPEOF_SQL = """
WITH parsed AS (
  SELECT menu_item_id,
         CASE WHEN json_valid(menu_item_health_metrics_obj)
              THEN CAST(menu_item_health_metrics_obj AS JSON) END AS j
  FROM menu)
SELECT menu_item_id,
  CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
       WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
       WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' END
    AS obj_type,
  CASE json_type(json_extract(j, '$.menu_item_health_metrics'))
       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
       WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
       WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' END
    AS metrics_type
FROM parsed
"""


def menu_first_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ingredient listed in each item's health data."""
    menu = health_value(_menu(spark, data_dir))
    path = "$.menu_item_health_metrics[0].ingredients[0]"
    is_text = variant.type_name(variant.field(F.col("health"), path)) == "string"
    first = F.when(is_text, variant.get(F.col("health"), path, "string"))
    return menu.select("menu_item_id", "menu_item_name", first.alias("first_ingredient"))


MENU_FIRST_INGREDIENT_SQL = """
WITH parsed AS (
  SELECT menu_item_id, menu_item_name,
         CASE WHEN json_valid(menu_item_health_metrics_obj)
              THEN CAST(menu_item_health_metrics_obj AS JSON) END AS j
  FROM menu)
SELECT menu_item_id, menu_item_name,
       CASE WHEN json_type(j, '$.menu_item_health_metrics') = 'ARRAY'
             AND json_type(j, '$.menu_item_health_metrics[0].ingredients') = 'ARRAY'
            THEN json_extract_string(j, '$.menu_item_health_metrics[0].ingredients[0]') END
         AS first_ingredient
FROM parsed
"""


def menu_health_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item id stored inside each health value, checked against the row's id."""
    menu = health_value(_menu(spark, data_dir))
    json_id = variant.whole_number(F.col("health"), "$.menu_item_id")
    return menu.select("menu_item_id", json_id.alias("json_menu_item_id")).withColumn(
        "matches", F.col("json_menu_item_id") == F.col("menu_item_id"))


MENU_HEALTH_FIELDS_SQL = """
WITH parsed AS (
  SELECT menu_item_id,
         CASE WHEN json_valid(menu_item_health_metrics_obj)
              THEN CAST(menu_item_health_metrics_obj AS JSON) END AS j
  FROM menu),
ids AS (
  SELECT menu_item_id,
    CASE WHEN json_type(j, '$.menu_item_id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.menu_item_id') AS BIGINT)
         WHEN json_type(j, '$.menu_item_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.menu_item_id'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.menu_item_id') AS BIGINT) END
      AS json_menu_item_id
  FROM parsed)
SELECT menu_item_id, json_menu_item_id, json_menu_item_id = menu_item_id AS matches FROM ids
"""


def cost_variant_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store costs in a semi-structured column (table ``test_menu``), then
    read their type back and double them."""
    menu = _menu(spark, data_dir)
    work = run_dir(spark, "cost_variant_doubled")
    ns = f"scratch_{run_token()}"
    catalog.create_namespace(spark, ns, f"{work}/{ns}.db")
    stored = catalog.save_table(
        menu.select(F.col("cost_of_goods_usd").cast("variant").alias("cost_of_goods_variant")),
        f"{ns}.test_menu")
    v = F.col("cost_of_goods_variant")
    cost = variant.get(v, "$", "decimal(38,4)")
    return stored.select(cost.alias("cost"), variant.type_name(v).alias("cost_type"),
                         (cost * 2).cast("decimal(38,4)").alias("doubled"))


COST_VARIANT_DOUBLED_SQL = """
SELECT cost_of_goods_usd AS cost,
       CASE WHEN cost_of_goods_usd IS NOT NULL THEN 'decimal' END AS cost_type,
       CAST(cost_of_goods_usd * 2 AS DECIMAL(38,4)) AS doubled
FROM menu
"""


# ------------------------------------------------------------ text

def menu_prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generation prompt per menu item."""
    menu = _menu(spark, data_dir)
    return menu.select("menu_item_id", "menu_item_name",
                       text.prompt(F.col("menu_item_name")).alias("prompt"))


MENU_PROMPT_BUILD_SQL = """
SELECT menu_item_id, menu_item_name,
       CASE WHEN menu_item_name IS NOT NULL
            THEN 'Tell me why this food is tasty: ' || menu_item_name END AS prompt
FROM menu
"""


# ------------------------------------------------------------ filters and counts

def menu_items_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "Smoky") -> DataFrame:
    """Items whose name starts with ``prefix``, case and accents exact."""
    menu = _menu(spark, data_dir)
    return menu.where(F.col("menu_item_name").startswith(prefix)) \
        .select("menu_item_id", "menu_item_name")


MENU_ITEMS_BY_PREFIX_SQL = """
SELECT menu_item_id, menu_item_name FROM menu WHERE starts_with(menu_item_name, 'Smoky')
"""


def menu_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per (category, subcategory), ascending, nulls last."""
    _menu(spark, data_dir)
    return spark.sql("""
        SELECT item_category, item_subcategory, count(1) AS nb
        FROM menu GROUP BY ALL
        ORDER BY item_category ASC NULLS LAST, item_subcategory ASC NULLS LAST""")


MENU_CATEGORY_COUNTS_SQL = """
SELECT item_category, item_subcategory, count(*) AS nb FROM menu
GROUP BY item_category, item_subcategory
ORDER BY item_category NULLS LAST, item_subcategory NULLS LAST
"""


def menu_subcategory_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and highest sale price per subcategory."""
    menu = _menu(spark, data_dir)
    return (menu.groupBy("item_subcategory")
            .agg(F.count(F.lit(1)).alias("nb"), F.max("sale_price_usd").alias("max_price"))
            .orderBy(F.asc_nulls_last("item_subcategory")))


MENU_SUBCATEGORY_PRICE_STATS_SQL = """
SELECT item_subcategory, count(*) AS nb, max(sale_price_usd) AS max_price FROM menu
GROUP BY item_subcategory ORDER BY item_subcategory NULLS LAST
"""


# ------------------------------------------------------------ session entry point and upkeep

def append_brand_items(session: SparkSession, brand: str, target: str,
                       menu: str = "menu") -> DataFrame:
    """A session entry point: the menu of one brand (compared exactly),
    four columns, appended to ``target``; returns the target table."""
    rows = (session.table(menu)
            .filter(F.col("truck_brand_name") == F.lit(brand))
            .select("menu_item_id", "menu_item_name", "item_category", "sale_price_usd"))
    return catalog.save_table(rows, target, mode="append")


def menu_brand_items_append(spark: SparkSession, data_dir: str) -> DataFrame:
    menu = _menu(spark, data_dir)
    brand = menu.where(F.col("menu_item_id") == 10).select("truck_brand_name").first()[0]
    work = run_dir(spark, "menu_brand_items_append")
    ns = f"scratch_{run_token()}"
    catalog.create_namespace(spark, ns, f"{work}/{ns}.db")
    return append_brand_items(spark, brand, f"{ns}.brand_items")


MENU_BRAND_ITEMS_APPEND_SQL = """
SELECT menu_item_id, menu_item_name, item_category, sale_price_usd FROM menu
WHERE truck_brand_name = (SELECT truck_brand_name FROM menu WHERE menu_item_id = 10)
"""


def increase_prices(spark: SparkSession, table: str) -> DataFrame:
    """The price-increase procedure: every non-null sale price plus 1,
    written back; not idempotent."""
    return upkeep.update_rows(spark, table, {"sale_price_usd": F.col("sale_price_usd") + 1})


def menu_price_increase(spark: SparkSession, data_dir: str, calls: int = 2) -> DataFrame:
    menu = _menu(spark, data_dir)
    work = run_dir(spark, "menu_price_increase")
    ns = f"scratch_{run_token()}"
    catalog.create_namespace(spark, ns, f"{work}/{ns}.db")
    table = f"{ns}.menu_work"
    catalog.save_table(menu, table)
    for _ in range(calls):
        increase_prices(spark, table)
    return spark.table(table)


MENU_PRICE_INCREASE_SQL = """
SELECT * REPLACE (CAST(sale_price_usd + 2 AS DECIMAL(38,4)) AS sale_price_usd) FROM menu
"""


def menu_health_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per brand, and how many the health data flags healthy,
    gluten-free, dairy-free and nut-free (first metrics entry; a missing or
    mis-shaped entry counts as not flagged)."""
    menu = health_value(_menu(spark, data_dir))

    def flagged(name: str):
        value = variant.get(F.col("health"), f"$.menu_item_health_metrics[0].{name}", "string")
        return F.count(F.when(value == "Y", True))

    return menu.groupBy("truck_brand_name").agg(
        F.count(F.lit(1)).alias("nb_items"),
        flagged("is_healthy_flag").alias("nb_healthy"),
        flagged("is_gluten_free_flag").alias("nb_gluten_free"),
        flagged("is_dairy_free_flag").alias("nb_dairy_free"),
        flagged("is_nut_free_flag").alias("nb_nut_free"))


MENU_HEALTH_FLAG_COUNTS_SQL = """
WITH parsed AS (
  SELECT truck_brand_name,
         CASE WHEN json_valid(menu_item_health_metrics_obj)
              THEN CAST(menu_item_health_metrics_obj AS JSON) END AS j
  FROM menu),
first_entry AS (
  SELECT truck_brand_name,
         CASE WHEN json_type(j, '$.menu_item_health_metrics') = 'ARRAY'
              THEN json_extract(j, '$.menu_item_health_metrics[0]') END AS e
  FROM parsed)
SELECT truck_brand_name, count(*) AS nb_items,
       count(*) FILTER (WHERE json_extract_string(e, '$.is_healthy_flag') = 'Y') AS nb_healthy,
       count(*) FILTER (WHERE json_extract_string(e, '$.is_gluten_free_flag') = 'Y')
         AS nb_gluten_free,
       count(*) FILTER (WHERE json_extract_string(e, '$.is_dairy_free_flag') = 'Y')
         AS nb_dairy_free,
       count(*) FILTER (WHERE json_extract_string(e, '$.is_nut_free_flag') = 'Y') AS nb_nut_free
FROM first_entry GROUP BY ALL
"""


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingredient: the menu items that list it and the portions sold of them.

    Every ingredient of every metrics entry counts, once per item.  Sales are
    summed per menu item before they meet the ingredients.
    """
    menu = health_value(_menu(spark, data_dir)).select("menu_item_id", "health")
    entries = menu.select("menu_item_id", F.explode(variant.get(
        F.col("health"), "$.menu_item_health_metrics", "array<variant>")).alias("entry"))
    values = entries.select("menu_item_id", F.explode(variant.get(
        F.col("entry"), "$.ingredients", "array<variant>")).alias("value"))
    listed = (values.where(variant.type_name(F.col("value")) == "string")
              .select("menu_item_id", variant.get(F.col("value"), "$", "string").alias("ingredient"))
              .distinct())
    sold = (catalog.read_table(spark, data_dir, "order_detail")
            .select("order_detail_id", "menu_item_id", "quantity").distinct()
            .groupBy("menu_item_id").agg(F.sum("quantity").alias("sold")))
    return (listed.join(sold, "menu_item_id", "left").groupBy("ingredient")
            .agg(F.count(F.lit(1)).alias("nb_items"),
                 F.coalesce(F.sum("sold"), F.lit(0)).alias("quantity_sold")))


INGREDIENT_DEMAND_SQL = """
WITH parsed AS (
  SELECT menu_item_id, CASE WHEN json_valid(menu_item_health_metrics_obj)
                            THEN CAST(menu_item_health_metrics_obj AS JSON) END AS j
  FROM menu),
entries AS (
  SELECT menu_item_id, unnest(json_extract(j, '$.menu_item_health_metrics[*]')) AS e FROM parsed),
vals AS (SELECT menu_item_id, unnest(json_extract(e, '$.ingredients[*]')) AS v FROM entries),
listed AS (
  SELECT DISTINCT menu_item_id, json_extract_string(v, '$') AS ingredient
  FROM vals WHERE json_type(v) = 'VARCHAR'),
sold AS (
  SELECT menu_item_id, sum(quantity) AS sold
  FROM (SELECT DISTINCT * FROM order_detail) GROUP BY menu_item_id)
SELECT ingredient, count(*) AS nb_items, CAST(coalesce(sum(sold), 0) AS BIGINT) AS quantity_sold
FROM listed LEFT JOIN sold USING (menu_item_id) GROUP BY ingredient
"""


def menu_items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of menu items bought in one order: how often, and how much
    more often than chance (``lift``).

    Equal baskets are counted before they are opened into pairs, so the pairs
    grow with the different baskets and not with the orders.
    """
    prepare(spark)
    lines = catalog.read_table(spark, data_dir, "order_detail").select("order_id", "menu_item_id")
    baskets = (lines.groupBy("order_id").agg(F.sort_array(F.collect_set("menu_item_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    first = baskets.select("n", "items", F.explode("items").alias("item_a"))
    pairs = (first.select("n", "item_a", F.explode(F.filter("items", lambda i: i > F.col("item_a")))
                          .alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("n").alias("nb_orders")))
    orders_with = first.groupBy("item_a").agg(F.sum("n").alias("orders"))
    a = orders_with.withColumnRenamed("orders", "orders_a")
    b = orders_with.select(F.col("item_a").alias("item_b"), F.col("orders").alias("orders_b"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(a, "item_a").join(b, "item_b")
            .select("item_a", "item_b", "nb_orders",
                    (F.col("nb_orders").cast("double") * baskets.select(F.sum("n")).scalar() / chance)
                    .alias("lift")))


MENU_ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_detail),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS nb_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, nb_orders,
       CAST(nb_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b
"""
