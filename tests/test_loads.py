"""Loads: CSV round trips, name matching, all-or-nothing loads, incremental
loads, in-place tables and stage listings, on small rows built here."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from granary.plans import rentals
from granary.session import run_token
from granary.sources import catalog, loads
from granary.sources.external import extract_fields, schemaless_table, typed_table
from granary.sources.incremental import RunReport, load_new_files
from granary.sources.stage import list_stage, prefix_glob, unload

ODD_SCHEMA = ("id bigint, name string, note string, amount decimal(38,4), "
              "ratio double, at timestamp_ntz, day date")
# Odd rows, made up for the test: quotes, commas, JSON text, padding, empty
# text versus null, microseconds, a null in every column.
ODD_ROWS = [
    (1, 'say "hi", then go', '{"a": [1, 2]}', decimal.Decimal("12.3456"), 1.5,
     datetime.datetime(2024, 1, 1, 0, 0, 0, 123456), datetime.date(2024, 1, 1)),
    (2, "  padded  ", "", decimal.Decimal("0.0001"), -0.0,
     datetime.datetime(2023, 12, 31, 23, 59, 59, 999999), datetime.date(2023, 12, 31)),
    (3, None, None, None, None, None, None),
    (4, "ünïcödé, ok", "line", decimal.Decimal("-5"), 1e-300,
     datetime.datetime(2022, 6, 1, 12, 0), datetime.date(2022, 6, 1)),
]


def _namespace(spark, scratch):
    ns = f"t_{run_token()}"
    return catalog.create_namespace(spark, ns, f"{scratch}/{ns}.db")


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    unload(df, f"{scratch}/stage", "odd", "csv")
    back = loads.read_csv(spark, f"{scratch}/stage/odd", df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_header_line_is_skipped_in_every_file_and_gzip_is_read(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).repartition(3)
    unload(df, f"{scratch}/stage", "plain", "csv", header="true")
    unload(df, f"{scratch}/stage", "packed", "csv", header="true", compression="gzip")
    for name in ("plain", "packed"):
        back = loads.read_csv(spark, f"{scratch}/stage/{name}", df.schema, header=True)
        assert back.count() == len(ODD_ROWS)
        assert back.where(F.col("name") == "name").count() == 0


def test_match_by_name_ignoring_case(spark):
    target = spark.createDataFrame([], "a bigint, b string, c date").schema
    files = spark.createDataFrame([("x", 5, "extra")], "B string, A int, Z string")
    out = loads.match_by_name(files, target, case_sensitive=False).collect()
    assert out == [(5, "x", None)]
    exact = loads.match_by_name(files, target, case_sensitive=True).collect()
    assert exact == [(None, None, None)]


def test_match_by_name_refuses_names_equal_but_for_case(spark):
    target = spark.createDataFrame([], "a bigint").schema
    files = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Note", "NOTE")
    with pytest.raises(loads.LoadError):
        loads.match_by_name(files, target, case_sensitive=False)


def test_bad_value_fails_whole_load_and_leaves_target(spark, scratch):
    ns = _namespace(spark, scratch)
    table = catalog.create_table_ddl(spark, f"{ns}.t", "a bigint, b date")
    catalog.insert_into(spark.createDataFrame([(0, None)], "a bigint, b date"), table)
    files = spark.createDataFrame([("1", "2024-01-01"), ("2", "not a date")], "a string, b string")
    with pytest.raises(Exception):
        loads.match_by_name(files, spark.table(table).schema).write.insertInto(table)
    assert spark.table(table).count() == 1


def test_strict_csv_load_rejects_overlong_code_atomically(spark, scratch):
    ns = _namespace(spark, scratch)
    good = spark.createDataFrame([(1, "EUR"), (2, "USD")], "id bigint, code string")
    unload(good, f"{scratch}/ok", "codes", "csv")
    table = catalog.create_table_ddl(spark, f"{ns}.codes", "id bigint, code VARCHAR(3)")
    assert loads.strict_csv_load(spark, table, f"{scratch}/ok/codes") == (False, 2)
    bad = good.union(spark.createDataFrame([(3, "EURO")], "id bigint, code string"))
    unload(bad, f"{scratch}/bad", "codes", "csv")
    assert loads.strict_csv_load(spark, table, f"{scratch}/bad/codes") == (True, 2)


def test_strict_load_rejects_wrong_field_count(spark, scratch):
    ns = _namespace(spark, scratch)
    path = f"{scratch}/fields"
    spark.createDataFrame([("1,EUR,extra",), ("2,USD",)], "v string").write.text(path)
    table = catalog.create_table_ddl(spark, f"{ns}.codes", "id bigint, code VARCHAR(3)")
    failed, loaded = loads.strict_csv_load(spark, table, path)
    assert failed and loaded == 0


def test_positional_load_parses_json_cells(spark, scratch):
    ns = _namespace(spark, scratch)
    df = spark.createDataFrame([(1, '{"k": [1, {"x": "y"}]}'), (2, "null"), (3, None)],
                               "id bigint, obj string")
    unload(df, f"{scratch}/stage", "menu", "csv")
    table = catalog.create_table_ddl(spark, f"{ns}.menu", "id bigint, obj variant")
    loads.load_csv_by_position(spark, table, f"{scratch}/stage/menu")
    got = {r.id: r.t for r in spark.table(table).select(
        "id", F.schema_of_variant("obj").alias("t")).collect()}
    assert got[1].startswith("OBJECT") and got[2] == "VOID" and got[3] is None


def test_incremental_load_skips_loaded_files(spark, scratch):
    ns = _namespace(spark, scratch)
    stage = f"{scratch}/inc"
    table = catalog.create_table_ddl(spark, f"{ns}.t", "source_file string, a bigint")

    def read(paths):
        return spark.read.parquet(*paths)

    unload(spark.createDataFrame([(1,), (1,)], "a bigint"), stage, "f1.parquet")
    assert load_new_files(spark, table, stage, read) == RunReport(1, 1)
    assert load_new_files(spark, table, stage, read) == RunReport(0, 1)
    unload(spark.createDataFrame([(2,)], "a bigint"), stage, "f2.parquet")
    assert load_new_files(spark, table, stage, read) == RunReport(1, 2)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [("f1.parquet", 1), ("f1.parquet", 1), ("f2.parquet", 2)]


def test_external_tables_expose_file_names_and_objects(spark, scratch):
    stage = f"{scratch}/ext"
    df = spark.createDataFrame([(1, None, datetime.date(2020, 5, 1)), (2, "b", None)],
                               "a bigint, b string, d date")
    unload(df.where("a = 1"), stage, "part_1.parquet")
    unload(df.where("a = 2"), stage, "part_2.parquet")
    objects = schemaless_table(spark, stage)
    typed = extract_fields(objects, {"a": df.schema["a"].dataType, "b": df.schema["b"].dataType,
                                     "d": df.schema["d"].dataType})
    got = sorted(tuple(r) for r in typed.collect())
    assert got == [("part_1.parquet", 1, None, datetime.date(2020, 5, 1)),
                   ("part_2.parquet", 2, "b", None)]


def _scan_files(df) -> int:
    """Files read by the scans of an executed query (Spark's numFiles metric)."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        if metrics.contains("numFiles"):
            total += metrics.apply("numFiles").value()
    return total


def test_file_name_filter_prunes_files(spark, scratch):
    stage = f"{scratch}/prune"
    df = spark.range(100).withColumn("y", F.when(F.col("id") < 50, 2020).otherwise(2021))
    for year in (2020, 2021):
        unload(df.where(F.col("y") == year).repartition(3), stage, f"rentals_{year}.parquet")
    ext = typed_table(spark, stage, {"id": F.col("id")})
    chosen = ext.where(F.col("filename") == "rentals_2020.parquet").drop("value")
    assert chosen.count() == 50
    chosen.collect()
    assert _scan_files(chosen) == 3


def test_stage_listing_laws(spark, scratch):
    stage = f"{scratch}/listing"
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id bigint, ch string")
    (df.withColumn("channel", F.coalesce("ch", F.lit("unknown"))).write
     .partitionBy("channel").csv(stage))
    files = list_stage(spark, stage).collect()
    names = [f.name for f in files]
    assert len(names) == len(set(names))
    assert all(f.size > 0 for f in files)
    assert {n.split("/")[0] for n in names} == {"channel=a", "channel=b", "channel=unknown"}
    back = spark.read.schema("id bigint, ch string").csv([f"{stage}/{n}" for n in names])
    assert sorted(r.id for r in back.collect()) == [1, 2, 3]


def test_prefix_selects_entries_by_name_start(spark, scratch):
    stage = f"{scratch}/prefix"
    unload(spark.range(3), stage, "rentals_2020.parquet")
    unload(spark.range(5), stage, "rentals_2021.parquet")
    assert rentals.count_in_place(spark, stage, "rentals_2021").first().nb == 5
    assert spark.read.parquet(prefix_glob(stage, "rentals_20")).count() == 8


def test_insert_values_coerces_literals(spark, scratch):
    ns = _namespace(spark, scratch)
    table = catalog.create_table_ddl(
        spark, f"{ns}.boats", "hull BIGINT, draught DECIMAL(5,2), launched DATE, crew VARIANT")
    loads.insert_values(spark, table, [("7", "1.255", "1999-12-31", '{"cook": 2}'), (8, None, None, None)])
    rows = spark.sql(f"SELECT hull, draught, launched, variant_get(crew, '$.cook', 'int') AS cooks "
                     f"FROM {table} ORDER BY hull").collect()
    assert tuple(rows[0]) == (7, decimal.Decimal("1.26"), datetime.date(1999, 12, 31), 2)
    assert tuple(rows[1]) == (8, None, None, None)
    with pytest.raises(Exception):
        loads.insert_values(spark, table, [(9, 1, "soon", None)])
    assert spark.table(table).count() == 2


def test_incremental_load_finds_files_in_known_folders(spark, scratch):
    ns = _namespace(spark, scratch)
    stage = f"{scratch}/nested"
    table = catalog.create_table_ddl(spark, f"{ns}.t", "source_file string, a bigint")

    def run():
        return load_new_files(spark, table, stage, lambda paths: spark.read.parquet(*paths))
    for value, name in enumerate(("2024/01", "2024/02", "2024/02")):
        spark.createDataFrame([(value,)], "a bigint").write.mode("append").parquet(f"{stage}/{name}")
        assert run() == RunReport(1, 1)
        assert run() == RunReport(0, 1)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("2024", 0), ("2024", 1), ("2024", 2)]


def test_strict_load_refuses_padded_codes(spark, scratch):
    ns = _namespace(spark, scratch)
    spark.sql(f"CREATE TABLE {ns}.codes (code VARCHAR(3)) USING parquet LOCATION '{scratch}/codes'")
    for text, result in (("EUR", (False, 1)), ('"EUR "', (True, 1))):
        path = f"{scratch}/{len(text)}"
        spark.createDataFrame([(text,)], "v string").write.text(path)
        assert loads.strict_csv_load(spark, f"{ns}.codes", path) == result


def test_incremental_load_repairs_ledger_after_a_crash(spark, scratch):
    ns = _namespace(spark, scratch)
    stage = f"{scratch}/inc2"
    table = catalog.create_table_ddl(spark, f"{ns}.t", "source_file string, a bigint")
    unload(spark.createDataFrame([(1,)], "a bigint"), stage, "f1.parquet")
    # Rows of f1 landed but the run stopped before its ledger entry was written.
    spark.createDataFrame([("f1.parquet", 1)], "source_file string, a bigint") \
        .write.insertInto(table)
    report = load_new_files(spark, table, stage, lambda paths: spark.read.parquet(*paths))
    assert report == RunReport(0, 1)
    assert spark.table(table).count() == 1


def test_header_only_file_loads_no_rows(spark, scratch):
    path = f"{scratch}/header_only"
    spark.createDataFrame([("id,name",)], "v string").write.text(path)
    rows = loads.read_csv(spark, path, spark.createDataFrame([], "id bigint, name string").schema,
                          header=True)
    assert rows.count() == 0


def test_named_format_keeps_awkward_text(spark, scratch):
    """Text made up to upset a semicolon-separated file comes back unchanged."""
    partner = loads.FileFormat(delimiter=";", header=True, null_text="\\N", line_breaks=True)
    rows = [(1, " a;b "), (2, 'say "hi"'), (3, "back\\slash\\"), (4, "two\nlines"), (5, ""), (6, None),
            (7, "\\N "), (8, '";"'), (9, "\\\""), (10, "one\r\ntwo")]
    df = spark.createDataFrame(rows, "k int, t string")
    unload(df, f"{scratch}/stage", "odd.csv", "csv", files=3, **partner.unload_options())
    ns = catalog.create_namespace(spark, f"odd_{run_token()}", f"{scratch}/odd.db")
    table = catalog.create_table(spark, f"{ns}.odd", df.schema)
    back = loads.load_csv_by_position(spark, table, f"{scratch}/stage/odd*", partner)
    assert sorted(map(tuple, back.collect())) == rows


def test_insert_with_a_column_list(spark, scratch):
    ns = catalog.create_namespace(spark, f"some_{run_token()}", f"{scratch}/some.db")
    table = catalog.create_table_ddl(spark, f"{ns}.t", "a INT, b DATE, c STRING")
    got = loads.insert_values(spark, table, [("2024-05-06", "7")], ["b", "a"]).collect()
    assert [(r.a, str(r.b), r.c) for r in got] == [(7, "2024-05-06", None)]
    with pytest.raises(loads.LoadError):
        loads.insert_values(spark, table, [(1,)], ["d"])
