"""Exact copies, shards and URL verdicts against plain Python on small rows."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from fareband.llm import exact_dedup, sharding, url_filter

LONG = "".join(f"Sentence {i} of a long text. " for i in range(900))


def test_exact_copies(spark):
    texts = [None, "", " \t", "a b", "ab", "a  b", "a\u00a0b", LONG, LONG.replace(" ", "\n"), LONG + " ", LONG[:-2] + "!",
             "x" * 40000, "x" * 40001, "x" * 20000 + " " + "x" * 20000, "é" * 3, "\U0001f600 \U0001f600", "\U0001f600\U0001f600"]
    rows = [(100 - i, t, i) for i, t in enumerate(texts)] + [(7, "twice", 0), (7, "twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe int")
    norm = lambda t: re.sub("[ \t-\r]", "", t or "")
    for options in ({}, {"hashes": 1, "bits": 2}):  # two bits: identifiers collide until there are enough
        got = exact_dedup.dedup_by_recipe(docs, **options).collect()
        assert len(got) == len(rows) and sum(r.kept for r in got) == len({norm(t) for _, t, _ in rows})
        by_id = {i: t for i, t, _ in rows}
        for r in got:
            same = [(-len(t or ""), i) for i, t, _ in rows if norm(t) == norm(by_id[r.doc_id])]
            assert (r.keep_id, r.group_size) == (min(same)[1], len(same))
            assert r.text_sha256 == hashlib.sha256(norm(by_id[r.doc_id]).encode()).hexdigest()
            assert r.kept == (r.doc_id == r.keep_id) or r.doc_id == 7
    assert exact_dedup.dedup_by_recipe(docs.limit(0)).count() == 0


def test_shards(spark, tmp_path):
    rows = [(i, f"text {i}" if i % 7 else None, i % 3) for i in range(500)] + [(None, "no id", 1), (3, "text 3", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _bucket int").withColumnRenamed("_bucket", "size")
    runs = []
    for name, parts in (("a", 3), ("b", 5)):
        sharding.write_shuffled_shards(docs.repartition(parts), str(tmp_path / name), 4, bucket_bytes=300)
        runs.append(spark.read.parquet(str(tmp_path / name)).collect())
    assert sorted(map(tuple, runs[0]), key=str) == sorted(map(tuple, runs[1]), key=str)  # however rows arrive
    assert sorted(((r.doc_id, r.text, r["size"]) for r in runs[0]), key=str) == sorted(rows, key=str)
    for s in range(4):
        slots = [(r.slot, r.doc_id) for r in runs[0] if r.shard == s]
        assert sorted(x for x, _ in slots) == list(range(len(slots))) and 80 < len(slots) < 180
        order = [i for _, i in sorted(slots) if i is not None]
        assert order != sorted(order)
    grown = docs.select(sharding.shard_of(F.col("doc_id"), 4, 1).alias("a"), sharding.shard_of(F.col("doc_id"), 5, 1).alias("b"))
    assert all(r.a == r.b or r.b == 4 for r in grown.collect())
    sharding.write_shuffled_shards(docs.limit(0), str(tmp_path / "none"), 4)
    assert spark.read.schema("doc_id long").parquet(str(tmp_path / "none")).count() == 0


def test_url_verdicts(spark):
    rules = [("bad.org/", "block"), ("bad.org/news/", "allow"), ("good.com/shop/", "allow")]
    urls = {
        "http://X.Bad.org/shop/1": ("x.bad.org", "/shop/1", "bad.org/", "block"),
        "http://bad.org/news/2?x=/": ("bad.org", "/news/2", "bad.org/news/", "allow"),
        "http://notbad.org/other": ("notbad.org", "/other", None, "allow"),
        "http://bad.org": ("bad.org", "", None, None),
        "a://b://c/d#e": ("b:", "//c/d", None, None),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "https://good.com/shop/a": ("good.com", "/shop/a", "good.com/shop/", "allow"),
        "https://new.com/news/77": ("new.com", "/news/77", None, "allow"),
        "https://new.com/casino/77": ("new.com", "/casino/77", None, "block"),
    }
    more = [f"http://h{i % 5}.bad.org/casino/{i}" for i in range(90)] + [f"http://bad.org/news/{i}" for i in range(90)]
    rows = [(i, u, "h") for i, u in enumerate([*urls, *more])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(urls.values()):
        r = got[i]
        assert (r.host, r.path, r.rule) == want[:3], want
        assert want[3] in (None, r.verdict), (r, want)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_url_verdicts_on_deep_paths(spark):
    """Labels that differ only after the second segment, and deeper, give different verdicts."""
    rules = [("bad.org/", "block"), ("good.org/", "allow")]
    kinds = [("bad", "en/forum/casino"), ("good", "en/forum/news"), ("bad", "en/shop/a/b/c/pills"), ("good", "en/shop/a/b/c/books")]
    rows = [(i, f"http://{host}.org/{path}/{i}") for i, (host, path) in enumerate(kinds * 40)]
    wanted = {900 + i: ("block" if host == "bad" else "allow") for i, (host, _) in enumerate(kinds)}
    rows += [(900 + i, f"http://new.com/{path}/7") for i, (_, path) in enumerate(kinds)]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert {i: got[i] for i in wanted} == wanted and len(got) == len(rows)
