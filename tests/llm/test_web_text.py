"""Operators on web text against plain versions of their results.

The rows, with their texts, addresses, numbers and keys, are made up
for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm import (boosting, decision_rules, exact_copies, mixing, packing, personal_data,
                         quality_model, secret_scan, sharding, simhash, web_archive)

SCHEMA = "doc_id long, text string, source string, row_id long, name string"
WORD = "[^\x20\x09-\x0D]+"


def _rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [" ".join(rng.choice("oak elm fir ash yew bay").capitalize() if rng.random() < .1 else
                      "".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9)))
                      for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += [None, "", " \n\t", "\n\n", "é ß 😀", "one", "one two", "x" * 9000, texts[0].upper(),
              texts[1], texts[1], texts[2] + " more", "a b c " * 3000, "same line\nsame line\n \nsame line",
              "é" * 5000 + "end", "É" * 5000 + "END"]
    # Columns 4 and 5 clash with names that operators use themselves.
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", -i, "x") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in _rows()}


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_copies(docs, texts, none):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(_lower(text), []).append(key)
    for block_bytes in (7, 4096):
        got = {r.doc_id: r for r in exact_copies.exact_copies(docs, block_bytes=block_bytes).collect()}
        assert len(got) == len(texts)
        for text, keys in groups.items():
            for key in keys:
                r = got[key]
                assert (r.keep_id, r.group_size, r.kept) == (max(keys), len(keys), key == max(keys))
                assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_copies.drop_exact_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_copies.exact_copies(none).count() == 0


def test_texts_of_many_blocks_take_linear_time(spark):
    text = "Ü" + "ABCD efgh " * 800_000
    rows = spark.createDataFrame([(1, text), (2, text.lower().replace("ü", "Ü")), (3, text + "x")], "doc_id long, text string")
    start = time.monotonic()
    assert sorted(r.doc_id for r in exact_copies.drop_exact_copies(rows).collect()) == [2, 3]
    assert time.monotonic() - start < 60


def test_blocks_that_share_a_hash_get_different_names(spark):
    rows = [(1, 0, 5, b"a"), (2, 0, 5, b"b"), (3, 0, 5, b"a"), (4, 0, 6, b"a")]
    contents = spark.createDataFrame(rows, "row_id long, place int, hash long, block binary")
    got = {r.row_id: r.name for r in exact_copies._block_names(contents.drop("block"), contents).collect()}
    assert got[1] == got[3] and len({got[1], got[2], got[4]}) == 3


def test_near_copies(docs, texts, none):
    prints = {k: simhash.fingerprint(t) for k, t in texts.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {
        k: (f"{prints[k]:016x}", group[k]) for k in prints}
    kept = simhash.drop_near_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_copies(none).count() == 0


def test_links_survive_splitting_of_large_shards(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = {centre}
    for _ in range(400):
        value = centre
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            value ^= 1 << bit
        values.add(value)
    values = sorted(np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist())
    df = spark.createDataFrame([(v,) for v in values], "value long")

    def groups(max_shard):
        links = simhash.near_links(df, 3, max_shard)
        found = {r.node: r.root for r in simhash.components(links).collect()}
        return [found.get(v, v) for v in values]
    expected = {v: v for v in values}
    for a, b in simhash._shard_links([v & simhash.ALL_BITS for v in values], 3):
        expected[a - (1 << 64) if a >> 63 else a] = b - (1 << 64) if b >> 63 else b
    for got in (groups(20_000), groups(10)):
        assert len(set(zip(got, (expected[v] for v in values)))) == len(set(got)) == len(set(expected.values()))


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_of_marks_and_long_runs_of_space():
    vocabulary = packing.read_vocabulary()
    encodings = packing.encoding(vocabulary), packing.encoding(vocabulary, packing.WHOLE)
    rng = random.Random(3)
    texts = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext|", " " * 30_000, "\n" * 20_000 + "\tx"]
    texts += ["".join(rng.choice(["a", "it's", "é", "<|endoftext|>", "\x1c", "\u2003" * 12_000, " " * 11_000, "\n \t" * 5_000])
                      for _ in range(8)) for _ in range(12)]
    for text in texts:
        assert packing.token_ids(text, *encodings) == _tokenizer().encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(" " * 3_000_000 + "x", *encodings)) == 3_000_000


def test_a_vocabulary_too_large_for_two_bytes_is_refused(docs):
    ranks = b"\n".join(base64.b64encode(i.to_bytes(3, "big")) + b" %d" % i for i in range(70_000))
    with pytest.raises(ValueError):
        packing.token_pieces(docs, "doc_id", "text", ranks, with_ids=True)


def test_packing(docs, texts, none):
    rows = packing.pack(docs, sequence_tokens=256, group_pieces=50, with_ids=True).collect()
    tokenizer = _tokenizer()
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for key, text in texts.items():
        ids = [i for r in sorted(pieces[key], key=lambda r: r.start)
               for i in np.frombuffer(r.ids, "<u2").tolist()]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
        assert {r.doc_tokens for r in pieces[key]} == {len(ids)}
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack(none).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = random.Random(2)
    lengths = np.array(sorted((rng.randint(1, 100) for _ in range(300)), reverse=True))
    room: list[int] = []
    expected = []
    for length in lengths.tolist():
        at = next((i for i, r in enumerate(room) if r >= length), len(room))
        if at == len(room):
            room.append(100)
        room[at] -= length
        expected.append(at)
    assert packing.first_fit_decreasing(lengths, 100)[0].tolist() == expected


def test_mixing(docs, texts, none):
    got = {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    assert {k: r["size"] for k, r in got.items()} == {k: len(re.findall(WORD, t)) for k, t in texts.items()}
    source = {r[0]: r[2] for r in _rows()}
    for name in set(source.values()):
        members = [got[k] for k in got if source[k] == name]
        assert abs(sum(r.taken for r in members) - members[0].target) <= max(r["size"] for r in members)
        assert all(r.taken <= 3 * r["size"] for r in members)
    mixed = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert all(r.taken == r["size"] * mixed[k] for k, r in got.items())
    assert mixing.mixed_sizes(none).count() == 0


def test_shares_stop_at_three_times_a_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, total long")
    got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3)


def _statistics(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    inside = {p for i, w in enumerate(windows) if seen[w] > 1 for p in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_repeats_in_long_texts_are_real_ones(spark):
    # The hashes of "w55595458 x y" and "w14033880 x y" differ in their last 16 bits only.
    text = " ".join(["w55595458 x y", *(f"a{i}" for i in range(40_000)), "w14033880 x y", "one two three and one two three"])
    got = decision_rules.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(got)[1:6] == _statistics(text) and got.n_repeat_words == 6


def test_quality_rules(spark, docs, texts, none):
    noisy = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", " ", "#* "))
                            .otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    got = decision_rules.judged_documents(noisy, labels).collect()
    plain = {r.doc_id: r.text or "" for r in noisy.collect()}
    for r in got:
        assert tuple(r)[1:6] == _statistics(plain[r.doc_id])
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.base_failed == failed
        assert r.kept == (not failed and r.n_symbols == 0)
    assert decision_rules.judged_documents(none, labels).count() == 0
    assert decision_rules.judged_documents(docs, labels.where("quality > 1")).where("rule is not null").count() == 0


def test_quality_scores(spark, docs, none):
    rows = docs.where("length(text) > 200").select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("i"), "text", "doc_id")
    rows = rows.select((F.col("doc_id") * 10 + F.col("i")).alias("doc_id"), "text")
    rows = rows.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.replace("text", F.lit(" "), F.lit("$ | "))).otherwise(F.col("text")))
    labels = rows.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality_model.scored_documents(rows, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(scored) > 50
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)
    everything = quality_model.scored_documents(docs, labels).collect()
    assert len(everything) == docs.count() and all(0 <= r.score <= 1 for r in everything)
    assert quality_model.scored_documents(none, labels).count() == 0


def test_quality_sample_reaches_training_without_copies(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS quality")
    monkeypatch.setattr(quality_model, "fit_with_prior", lambda good, unlabelled: good.nbytes + unlabelled.nbytes)
    tracemalloc.start()
    try:
        size = quality_model.learn_quality(df, df)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * size
    finally:
        tracemalloc.stop()


def test_repeated_ids_do_not_swell_the_quality_sample(spark, monkeypatch):
    rows = [(i, f"text {i} {k}") for i in range(60) for k in range(40 if i % 2 else 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] * 2, "doc_id long, quality int")
    sizes = []
    monkeypatch.setattr(quality_model, "fit_with_prior", lambda good, unlabelled: sizes.append((len(good), len(unlabelled))))
    quality_model.learn_quality(df, labels, sample_rows=15)
    assert sizes == [(15, 15)]


def _luhn(digits: str) -> bool:
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
]
NUMBERS = ["a@b.co_x@y.com z@q", "1.2.3.4.5.6.7.8 999.1.1.1.2 0001.0255.3.4 1.2.3", "", None,
           "4111 1111 1111 1111 4111-1111-1111-1111", "+1 (555) 123-4567 x +12 (3) ", "@@a@@b.c@d.e f@-.-",
           "é😀 foo@bar.baz.qux 12345678901234567890123", "1..2.3.4.5 300.1.2.3.4", "7@x.y " * 700]


def test_personal_data(spark, none):
    df = spark.createDataFrame([*enumerate(NUMBERS)], "doc_id long, text string")
    for r in personal_data.personal_data_digest(df).collect():
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, test) in enumerate(PERSONAL)
                       for m in re.finditer(pattern, NUMBERS[r.doc_id] or "")
                       if test(m[0], re.sub("[^0-9]", "", m[0])))
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed
        assert (r.n_email, r.n_phone) == tuple(sum(s[2] == k for s in spans) for k in ("email", "phone"))
    assert personal_data.personal_data_digest(none).count() == 0
    found = personal_data.personal_spans(df.where("doc_id in (2, 3, 7)"))
    clean = personal_data.redacted(df.join(found, "doc_id"), "text", "base").collect()
    assert {r.doc_id: r.text for r in clean} == {2: "", 3: None, 7: "é😀 [email] 12345678901234567890123"}


def test_personal_data_in_long_texts_of_many_matches(spark):
    log = "".join(f"10.0.{i % 256}.7 took {i:07d}\n" for i in range(20_000))
    rows = ["1" * 200_000, "x@y" + ".c" * 100_000, "+1" + " 2" * 100_000, log]
    got = [r[1:5] for r in personal_data.personal_data_digest(
        spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [(0, 0, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0), (0, 20_000, 0, 0)]


def test_phone_numbers_without_country_code(spark):
    rng = random.Random(3)

    def digits(n: int) -> str:
        return "".join(rng.choices("23456789", k=n))
    # Made-up phone numbers, most of them national, and ordinary numbers.
    for national in (60, 600):
        phones = [f"Tel. ({digits(3)}) {digits(3)}-{digits(4)}" for _ in range(national)]
        others = [x for _ in range(100) for x in (
            f"about +1 ({digits(3)}) {digits(3)}-{digits(4)} or", f"sold {digits(1)},{digits(3)},{digits(3)} tons",
            f"on 19{digits(2)}-11-2{digits(1)} at", f"order {digits(10)} came", f"in 19{digits(2)}-19{digits(2)} it",
            f"card {digits(15)}0 void")]
        rows = [*enumerate(phones + others)]
        got = {r.doc_id: r.spans for r in personal_data.personal_data_digest(
            spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert all(got[i] == f"number:5:{len(t)}" for i, t in rows[:national])
        assert all(got[i].startswith("phone:") if "+" in t else "number" not in got[i] for i, t in rows[national:])


def test_boosted_trees_find_an_interaction():
    cells = [boosting.Cell((a, b), 50.0 * (a != b), 50.0 * (a == b)) for a in (0, 1) for b in (0, 1)]
    cells[0] = boosting.Cell((0, 0), 0.0, 80.0)
    trees = boosting.boost(cells)
    limit = boosting.threshold(trees, cells, 0.95)
    assert [sum(t.score(c.features) for t in trees) >= limit for c in cells] == [False, True, True, False]


def test_secrets(spark, none):
    key = hashlib.sha256(b"made up").hexdigest()
    rows = [f'token = "{key}" end', "secret: short, password='longer-one'", "AKIA" + "Q7" * 8 + " AKIA12", None, "",
            "my private key is wJalr9XUtnF3EMIK7MDENGbPx here", "the authentication_token_settings file"]
    got = [r.spans for r in secret_scan.secret_digest(
        spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()]
    assert got == [f"assign:0:{9 + len(key)},hex:9:{9 + len(key)}", "assign:15:35", "access:0:20", "", "",
                   "novel:18:43", ""]
    assert secret_scan.secret_digest(none).count() == 0


def test_secrets_of_letters_only():
    # Passwords made up for this test, then long ordinary words in the same places.
    novelty = secret_scan.Novelty(packing.read_vocabulary())
    rng = random.Random(4)
    secrets = ["kqzvxwpjrtnmbdfg", *("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (12, 16, 24, 40))]
    for secret in secrets:
        for form in (secret, secret.upper(), secret.capitalize()):
            assert secret_scan.secret_spans(f"smtp pass: '{form}'", novelty) == [(12, 3, "novel", 12 + len(form))]
    for word in ("responsibility", "Krankenversicherung", "INTERNATIONALIZATION", "desafortunadamente",
                 "Geschwindigkeitsbegrenzung", "electroencephalography", "abcdefghijklmnop", "x" * 20):
        assert secret_scan.secret_spans(f"smtp pass: '{word}'", novelty) == []


def test_shards_fit_their_limit(spark, docs, texts, none):
    same = docs.where("doc_id = 0").select("*", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("col")
    for df, limit in ((docs, 1 << 20), (docs, 20_000), (docs, 2000), (same, 40_000)):
        got = sharding.with_shards(df, shard_bytes=limit).select(
            "shard", F.octet_length("row.text").alias("n")).groupBy("shard").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).collect()
        assert sum(r.rows for r in got) == df.count()
        assert all(r.bytes <= limit or r.rows == 1 for r in got)
        names = [r.shard for r in got]
        assert not any(a != b and b.startswith(a) for a in names for b in names if "-" not in a + b)
    assert sharding.shard_assignments(none).count() == 0


def test_equal_rows_fill_pages_up_to_the_limit(spark):
    fitting = {400: 2, 1000: 1, 1500: 1, 90: 11}
    same = spark.createDataFrame([(n, "x" * n) for n in fitting] * 100, "doc_id long, text string").repartition(3)
    pages = sharding.shard_assignments(same, shard_bytes=1000).groupBy("doc_id", "shard").agg(
        F.count("*").alias("rows"), F.min("shard_bytes").alias("low"), F.max("shard_bytes").alias("high")).collect()
    for length, most in fitting.items():
        own = [r for r in pages if r.doc_id == length]
        assert len(own) == -(-100 // most) and sum(r.rows for r in own) == 100
        assert all(r.low == r.high == r.rows * length and r.rows <= most for r in own)


def test_archive_records(spark, scratch, none):
    page = ("<html lang='de'><title>A &amp; B</title><script>var x='</p>';</script>"
            "<p title='a>b'>One<br>two &#233;<!-- <p>no --></p></html>")
    rows = spark.createDataFrame([(1, "http://a.example/\r\nX: y", page), (2, None, None)],
                                 "page_id long, url string, html string")
    records = web_archive.derivatives(rows).orderBy("page_id", "warc_type").collect()
    text, facts = records[0], records[1]
    assert text.block == "A & B\nOne\ntwo é" and text.content_length == len(text.block.encode())
    assert text.refers_to == facts.refers_to and text.source_digest == web_archive.digest(page)
    assert "title: A & B\r\nlanguage: de\r\n" in facts.block and "\r\nX: y" not in text.header
    assert len({r.record_id for r in records}) == 4 and records[2].block == ""
    web_archive.write_warc(web_archive.derivatives(rows), f"{scratch}/warc", compression="none")
    written = "".join(r.value for r in spark.read.text(f"{scratch}/warc", wholetext=True).collect())
    assert written.count("WARC/1.1\r\n") == 4
    assert text.header + "\r\n" + text.block + "\r\n\r\n" in written


def test_broken_pages_take_linear_time():
    for page in ("<a " * 700_000, '<a ">" ' * 300_000, "<title " * 300_000, "<title>" * 300_000, "<html " * 300_000,
                 "<script " * 300_000, "<!-- " * 300_000, "<a '" * 500_001):
        start = time.monotonic()
        web_archive._convert([page])
        assert time.monotonic() - start < 10
    assert web_archive.plain_text('<p title="a > b">x<br/>y</p> 1 < 2 <b') == "x\ny\n1 < 2 <b"


def test_repeated_pages_have_records_of_their_own(spark):
    rows = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (2, None, None)], "page_id long, url string, html string")
    records = web_archive.derivatives(rows).collect()
    assert len({r.record_id for r in records}) == 6 and len({r.refers_to for r in records}) == 3
    assert all(r.block_digest == web_archive.digest(r.block) for r in records)


def test_the_class_prior_is_found_without_bad_labels():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, .4, (6000, 3)), rng.normal(-1, .4, (3000, 3))
    for share in (.4, .85):
        count = int(4000 * share)
        unlabelled = np.concatenate([good[:count], bad[:4000 - count][:3000]])
        model = quality_model.fit_with_prior(good[4000:], unlabelled)
        assert (model.scores(good[4000:]) >= .5).mean() > .98 and (model.scores(bad) < .5).mean() > .98


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline
    result = corpus_pipeline.run(spark, small_dir)
    assert result.count() > 0 and "sequence_id" in result.columns
