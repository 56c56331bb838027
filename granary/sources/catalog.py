"""Tables in the session catalog, stored as Parquet under the shared work folder.

A warehouse ``database.schema`` becomes one Spark namespace with an explicit
location in the shared work folder.  Every table made here is an external
Parquet table in a fresh folder of that namespace, so replacing, emptying or
dropping a table only changes the catalog: no file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from granary.session import run_token


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file set ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote(name: str) -> str:
    """Back-quote each part of a dotted name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str) -> str:
    """Create (or keep) a namespace whose managed tables live under ``location``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} "
              f"LOCATION '{location}'")
    return namespace


def namespace_location(spark: SparkSession, namespace: str) -> str:
    """Storage folder of a namespace (its managed-table root)."""
    for r in spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quote(namespace)}").collect():
        if r[0] == "Location":
            return r[1].rstrip("/")
    raise ValueError(f"{namespace} has no location")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for (a version of) table ``name`` inside its namespace."""
    namespace, _, table = name.rpartition(".")
    base = (namespace_location(spark, namespace) if namespace
            else spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))
    return f"{base}/{table}-{run_token()}"


def _is_managed(spark: SparkSession, name: str) -> bool:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if r.col_name == "Type":
            return r.data_type.strip().upper() == "MANAGED"
    return False


def forget_table(spark: SparkSession, name: str) -> None:
    """Drop a table's catalog entry, never its files.

    Tables made here are external (their files stay when the entry goes);
    a managed table would lose its files, so it is refused instead.
    """
    if not spark.catalog.tableExists(name):
        return
    if _is_managed(spark, name):
        raise ValueError(f"{name} is a managed table; replace it explicitly")
    spark.sql(f"DROP TABLE {quote(name)}")


def create_table(spark: SparkSession, name: str, schema: StructType,
                 replace: bool = True) -> str:
    """Create an empty Parquet table with exactly ``schema``.

    With ``replace`` an existing table of that name is replaced, as
    ``CREATE OR REPLACE TABLE`` does (its old files are left where they
    are); reruns therefore never double rows.
    """
    ddl = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    return create_table_ddl(spark, name, ddl, replace)


def create_table_ddl(spark: SparkSession, name: str, columns_ddl: str,
                     replace: bool = True) -> str:
    """Create an empty Parquet table from a column list in DDL text.

    DDL keeps what a ``StructType`` cannot say, such as ``VARCHAR(3)`` length
    limits and column ``DEFAULT`` values.  The table gets a fresh folder of
    its own.
    """
    if replace:
        forget_table(spark, name)
    spark.sql(f"CREATE TABLE {quote(name)} ({columns_ddl}) USING parquet "
              f"LOCATION '{new_location(spark, name)}'")
    return name


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as a Parquet table (``CREATE OR REPLACE TABLE AS``, or
    append).  A replaced table's old files are left where they are."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        df.write.insertInto(name)
        return spark.table(name)
    if mode == "overwrite":
        forget_table(spark, name)
    (df.write.format("parquet").mode("errorifexists")
     .option("path", new_location(spark, name)).saveAsTable(name))
    return spark.table(name)


def insert_into(df: DataFrame, name: str) -> DataFrame:
    """Append rows by position into an existing table."""
    df.write.insertInto(name)
    return df.sparkSession.table(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row of a table, keeping its declaration: the table is
    pointed at a fresh, empty folder (earlier files are left in place)."""
    empty = new_location(spark, name)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{empty}'")
    spark.catalog.refreshTable(name)


def table_names(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the (non-temporary) tables of a namespace, sorted."""
    rows = spark.sql(f"SHOW TABLES IN {quote(namespace)}").collect()
    return sorted(r.tableName for r in rows if not r.isTemporary)
