"""Archives, URL rules and nearest vectors on small tables."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from wattsight.llm.url_rules import filter_urls
from wattsight.llm.vector_tree import nearest_vectors
from wattsight.llm.warc import read_archives, write_archives
from wattsight.plans.stage import new_work_dir

RULES = (("block", "net/"), ("allow", "example.net/en/"))


def test_archives_give_back_every_page(spark):
    pages = ["<p>one</p>", None, "", "<p>one</p>", "café\r\n\r\n" * 30_000, "<p>one</p>", "WARC/1.1\r\n\r\n"]
    rows = [(i, f"http://a.example/{i} \n", h, "clash") for i, h in enumerate(pages)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string"), new_work_dir(spark, "pages"), archive_bytes=1000)
    found = {r["page_id"]: r for r in read_archives(files).collect()}
    assert len(found) == len(pages)
    for i, html in enumerate(pages):
        data = (html or "").encode()
        first = min(k for k, h in enumerate(pages) if (h or "") == (html or ""))
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert row["payload"] == (data if i == first else None) and row["digest_matches"]
    none = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), new_work_dir(spark, "pages"))
    assert read_archives(none).count() == 0


def test_rules_come_first_and_associations_reach_further(spark):
    # A made-up spam site under net, which a rule blocks, and its copy under com, which none names.
    urls = [f"http://pills{i}.spam.net/buy/{i}" for i in range(60)] + [f"https://shop{i}.example.com/en/{i}" for i in range(200)]
    urls += ["HTTP://WWW.Example.NET/en/x?q#f", "http://a.example.net/de/", "http://example.net", None, "no url", "http://x.com/buy/9", "http://notnet/", "://?"]
    rows = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    last = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in (rows[i] for i in range(260, 268))]
    assert last == [
        ("www.example.net", "/en/x", "example.net/en/", "allow"), ("a.example.net", "/de/", "net/", "block"), ("example.net", "", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.com", "/buy/9", None, "block"), ("notnet", "/", None, "allow"), ("", "", None, "allow"),
    ]
    assert rows[262]["matched"] == ["top=net"] and rows[265]["matched"] == ["folder=buy"]
    assert all(rows[i]["verdict"] == "allow" for i in range(60, 260))
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_a_small_blocked_site_gets_a_rule_among_many_urls(spark):
    # Made-up labels: 20 blocked URLs of one site among 30,000.
    site = F.when(F.col("id") < 20, "http://pills.example/").otherwise("http://shop.test/")
    labelled = spark.range(30_000).select(F.concat(site, "id").alias("url"), F.when(F.col("id") < 20, "block").otherwise("allow").alias("verdict"))
    pages = spark.createDataFrame([(1, "http://pills.example/new"), (2, "http://shop.test/new")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in filter_urls(pages, (), labelled).collect()} == {1: "block", 2: "allow"}


def test_nearest_vectors_against_a_full_scan(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a group of equal vectors, larger than an answer
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for q, answer in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        assert len(answer) == 20 and all(abs(s - scores[i]) < 1e-12 for i, s in answer)
        hits += len(set(order) & {i for i, _ in answer})
    assert hits / len(found) / 20 >= 0.9
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0).count() == 0
