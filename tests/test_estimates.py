"""Queries without one fixed answer, checked against brute force: approximate
counts and quantiles within their error bounds, previews, listings,
inference row alignment."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from granary.operators.inference import LeadSummary, run_model
from granary.plans import chat, orders
from granary.sources import catalog


def test_customer_reach_within_five_percent(spark, mid_dir):
    got = {r.truck_id: r for r in orders.truck_customer_reach_approx(spark, mid_dir).collect()}
    exact = (catalog.read_table(spark, mid_dir, "order_header").groupBy("truck_id")
             .agg(F.countDistinct("order_id").alias("o"), F.countDistinct("customer_id").alias("c"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.truck_id]
        assert g.nb_orders == r.o
        assert abs(g.approx_customers - r.c) <= max(0.05 * r.c, 1)


def test_quantiles_within_rank_error(spark, mid_dir):
    got = {r.truck_id: r for r in orders.order_total_quantiles_approx(spark, mid_dir).collect()}
    totals = {}
    for r in (catalog.read_table(spark, mid_dir, "order_header").dropDuplicates(["order_id"])
              .where("order_total IS NOT NULL").select("truck_id", "order_total").collect()):
        totals.setdefault(r.truck_id, []).append(r.order_total)
    assert set(got) == set(totals)
    for truck, values in totals.items():
        values.sort()
        n = len(values)
        assert got[truck].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[truck][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "estimate must be one of the truck's totals"
            tol = max(1, 0.01 * n)
            assert min(abs(rk - target) for rk in ranks) <= tol


def test_preview_is_a_sub_multiset(spark, small_dir):
    preview = [tuple(r) for r in orders.order_preview_limit(spark, small_dir).collect()]
    source = Counter(tuple(r) for r in catalog.read_table(spark, small_dir, "order_header").collect())
    assert len(preview) == min(100, sum(source.values()))
    assert not (Counter(preview) - source)


def test_storage_report_laws(spark, small_dir):
    rows = {r.table_name: r for r in orders.table_storage_report(spark, small_dir).collect()}
    assert set(rows) == {"order_header", "order_detail"}
    for name, r in rows.items():
        assert r.row_count == catalog.read_table(spark, small_dir, name).count()
        assert r.file_count >= 1 and r.bytes > 0


def test_inference_keeps_rows_aligned(spark, small_dir):
    answers = chat.menu_item_answer_summaries(spark, small_dir).collect()
    menu = catalog.read_table(spark, small_dir, "menu").count()
    assert len(answers) == menu
    for r in answers:
        if r.menu_item_name is None:
            assert r.answer is None
        else:
            assert r.menu_item_name in r.answer and r.summary


def test_chat_replies_one_per_conversation(spark, small_dir):
    replies = chat.review_sentiment_chat(spark, small_dir).collect()
    convs = catalog.read_table(spark, small_dir, "conversations").select("conv_id").distinct().count()
    assert len(replies) == convs
    assert {r.reply for r in replies} <= {"Positive", "Negative", "Neutral"}


def test_run_model_rejects_misaligned_models(spark):
    df = spark.createDataFrame([("a",), ("b",)], "t string")
    with pytest.raises(Exception):
        run_model(df, "t", "out", lambda: (lambda xs: [])).collect()
    got = run_model(df, "t", "out", LeadSummary).collect()
    assert [r.out for r in got] == ["a", "b"]
