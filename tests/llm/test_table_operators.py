"""Packing, mixing, top matches, the URL filter and the pipeline on small made-up tables."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tickforge.llm.mixing import mix_sources, mixing_exponent
from tickforge.llm.packing import NUMBERS, fill_patterns, numbered, pack_pieces
from tickforge.llm.top_matches import top_matches, whole_vectors
from tickforge.llm.url_filter import RULES, filter_pages


def first_fit(lengths, room):
    """Sequences that longest-first packing into the first with room needs."""
    left = []
    for length in sorted(lengths, reverse=True):
        place = next((i for i, free in enumerate(left) if free >= length), len(left))
        left[place:place + 1] = [(left + [room])[place] - length]
    return len(left)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(700)] + [64] * 30
    pieces = spark.createDataFrame([(n, "x") for n in lengths], "length long, offset_ string")
    rows = pack_pieces(pieces.mapInArrow(numbered, f"length long, offset_ string, {NUMBERS}"), 64).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= first_fit(lengths, 64)
    assert pack_pieces(spark.createDataFrame([], f"length long, {NUMBERS}")).count() == 0
    assert [p.times for p in fill_patterns({32: 4, 64: 1}, 64)] == [1, 2]


def test_mixture_keeps_every_document_and_its_weights(spark):
    docs = [(i, "big" if i % 3 else f"s{i % 5}" if i % 2 else None, 10 + i % 7, "x") for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, source string, size int, block string")
    rows = mix_sources(table, F.col("size"), block_tokens=5000).collect()
    assert {r.doc.doc_id for r in rows} == set(range(3000))
    assert len({(r.block, r.position) for r in rows}) == len(rows)
    assert max(r.epoch for r in rows) < 4
    share = lambda some: sum(r.doc.size for r in some if r.doc.source == "big") / sum(r.doc.size for r in some)
    assert share(rows) < 0.6
    assert all(abs(share([r for r in rows if r.block == b]) - share(rows)) < 0.05 for b in {r.block for r in rows})
    assert mix_sources(table.limit(0), F.col("size")).count() == 0


def test_exponent_meets_the_entropy(spark):
    shares = [0.7, 0.1, 0.1, 0.05, 0.05]
    exponent = mixing_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), 0.9, 100.0)
    weights = [s ** exponent for s in shares]
    entropy = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)
    assert abs(entropy - 0.9 * math.log(5)) < 1e-4
    assert mixing_exponent(spark.createDataFrame([(1.0,)], "share double")) == 1.0


def test_best_matches_equal_all_products(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(5)]) for i in range(300)]
    vectors += [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")]), (504, []), (505, [1.0]), (None, [1.0])]
    rows = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    found = {}
    for r in top_matches(rows.where("vec_id % 100 = 0"), rows, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    plain = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if i is not None and (i < 500 or i in (504, 505))}
    product = lambda a, b: sum(x * y for x, y in zip(plain[a], plain[b]))
    assert found == {q: sorted(((i, product(q, i)) for i in plain if i != q), key=lambda p: (-p[1], p[0]))[:7] for q in (0, 100, 200)}
    assert top_matches(rows.limit(0), rows).count() == 0


def test_blocks_reach_aliases_and_allows_go_first(spark):
    pages = [
        (1, "https://a.bad.net/x", None), (2, "http://www.one.org/p/1", '<link rel="canonical" href="https://a.bad.net/x">'),
        (3, "https://www.one.org/p/1?utm=1#top", ""), (4, "https://two.org/", "<meta http-equiv='refresh' content='0; url=https://good.example.net/en/5'>"),
        (5, "https://good.example.net/en/5", '<link href="https://a.bad.net/y" rel=canonical>'), (6, "https://a.bad.net/y", ""),
        (7, None, None), (8, "no url", ""), (9, "HTTPS://X.Example.COM/de/?q", ""), (9, "HTTPS://X.Example.COM/de/?q", ""), (10, "http://net", "")]
    rules = spark.createDataFrame(RULES, "rule string, decision string")
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, rule string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_pages(table, rules).collect()}
    assert rows == {
        1: ("a.bad.net", "/x", "net/", "block"), 2: ("www.one.org", "/p/1", None, "block"), 3: ("www.one.org", "/p/1", None, "block"),
        4: ("two.org", "/", None, "allow"), 5: ("good.example.net", "/en/5", "example.net/en/", "allow"),
        6: ("a.bad.net", "/y", "net/", "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("x.example.com", "/de/", "example.com/de/", "block"), 10: ("net", "", None, "allow")}
    assert filter_pages(table.limit(0), rules).count() == 0


def test_blocks_reach_the_declared_pages_alone(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = [
        ("https://shop.org/item?id=1", canonical("https://bad.net/a"), "block"), ("https://shop.org/item?id=2", None, "allow"),
        ("http://shop.org/item?utm_source=x&id=1#top", None, "block"), ("https://www.shop.org/item?id=1", None, "allow"),
        ("https://shop.org/item/?id=1", None, "allow"), ("https://www.org/p", canonical("https://bad.net/d"), "block"),
        ("https://m.org/p", None, "allow"), ("https://one.org/a/b/", None, "allow"), ("https://shop.org/item", None, "allow"),
        ("https://one.org/a/b.html", canonical("//bad.net/q"), "block"), ("https://one.org/a/c.html", canonical("page2.html"), "block"),
        ("https://one.org/a/page2.html", canonical("https://bad.net/b"), "block"), ("https://one.org/e/f/g", canonical("../../a/./page2.html?gclid=1"), "block"),
        ("https://two.org", canonical("list?a=1&amp;b=2"), "block"), ("https://two.org/list?a=1&b=2", canonical("https://bad.net/c"), "block"),
        ("https://two.org/x", canonical("http://one.org/a/page2.html#x"), "block"), ("https://two.org/y", canonical("mailto:a"), "allow")]
    rules = spark.createDataFrame([("bad.net/", "block")], "rule string, decision string")
    table = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {pages[r.page_id][0]: r.verdict for r in filter_pages(table, rules).collect()} == {url: verdict for url, _, verdict in pages}


def test_many_copies_end_as_one_document(spark, tmp_path):
    import corpus_pipeline

    text = "The first line that all copies share\n\nThe second line that all copies share"
    docs = [(i, text) for i in range(6)] + [(10, "A text of its own that nobody copies"), (11, f"{text}\nmore"), (12, ""), (13, None)]
    headed = "Contents\nThis long line stands below a short one"
    docs += [(i, headed) for i in range(20, 25)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_lines, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {
        10: "A text of its own that nobody copies", 11: f"{text}\nmore", 12: "", 13: None, 24: headed}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    docs = [(i, " ".join(rng.choices(words, k=80)), "en", f"s{i % 3}", 1, "x") for i in range(40)]
    docs += [(100, docs[0][1], "en", None, 1, "x"), (101, None, None, None, None, None), (102, "12", "en", "s1", 2, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    for (_, stage), ids in zip(corpus_pipeline.STAGES, [{*range(40), 100}, {*range(40), 100}, {*range(40)}, {*range(40)}, {*range(40)}]):
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert {doc_id for row in found for doc_id in ([row.doc_id] if "doc_id" in row else row.doc_ids)} == ids
    assert all(len(row.token_ids) == sum(row.lengths) for row in found)


def test_pipeline_of_no_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
