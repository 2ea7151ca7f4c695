"""Vector links, URL lists, components and the pipeline on small rows built here."""

from __future__ import annotations

import os
from datetime import date

import corpus_pipeline
import numpy as np

from aerowx.llm import cap_filters
from aerowx.llm.components import connected_components
from aerowx.llm.url_lists import listed_captures


def test_components_reach_the_smallest_node(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(5, 9), (9, 7), (3, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    base = random.standard_normal((12, 32))
    near = np.concatenate([b + random.standard_normal((15, 32)) * s for b, s in zip(base, np.linspace(0.05, 0.3, 12))])
    vectors = [*near.astype(np.float32).tolist(), *near[:20].astype(np.float32).tolist(), None, [], [0.0] * 32,
               [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    labels = [None if i % 41 == 0 else i % 2 for i in range(len(vectors))]
    table = spark.createDataFrame([(i, v, x, "own") for i, (v, x) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<float>, label int, filters string")
    monkeypatch.setattr(cap_filters, "BUCKET", 6)  # so that buckets are dealt out in parts
    found = sorted(cap_filters.linked_vectors(table).collect(), key=lambda r: r.vec_id)

    usable = [i for i in range(200) if labels[i] is not None]
    x = np.array([vectors[i] for i in usable], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([labels[i] for i in usable])
    close = (x @ x.T >= 0.93) & (same[:, None] == same[None, :])
    links, group = {i: int(c.sum()) - 1 for i, c in zip(usable, close)}, np.array(usable)
    for _ in usable:
        group = np.where(close, group, 10 ** 6).min(axis=1)
    groups = dict(zip(usable, group.tolist()))
    assert [r.n_links for r in found] == [links.get(i, 0) for i in range(len(vectors))]
    assert [r.component_id for r in found] == [groups.get(i, i) for i in range(len(vectors))]
    assert [r.kept for r in found] == [groups.get(i, i) == i for i in range(len(vectors))]
    assert cap_filters.linked_vectors(table.where("false")).count() == 0


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: date(2024, 1, d)
    entries = spark.createDataFrame([
        ("ads", "Bad.org", day(5), True), ("ads", "bad.org", day(5), True), ("ads", "bad.org", day(10), False),
        ("ads", "bad.org", day(20), True), ("paths", "ok.net/A/b", day(1), True), ("ads", None, day(1), True)],
        "list string, pattern string, dated date, listed boolean")
    cases = [("http://x.bad.org/", 4, False), ("http://x.BAD.org:80/p", 5, True), ("https://bad.org", 9, True),
             ("https://bad.org", 10, False), ("//u@bad.org./q", 25, True), ("http://notbad.org/", 6, False),
             ("http://ok.net/A/b/c?d#e", 3, True), ("http://ok.net/a/b", 3, False), ("no url", 6, False), (None, 6, False),
             ("", 6, False), ("http://bad.org", None, False), ("https://bad.org", 9, True)]
    captures = spark.createDataFrame([(i, u, d and day(d), "own") for i, (u, d, _) in enumerate(cases)],
                                     "page_id long, url string, fetched date, matches string")
    found = sorted(listed_captures(captures, entries).collect(), key=lambda r: r.page_id)
    assert [r.blocked for r in found] == [c[2] for c in cases]
    assert found[6].matches == ["paths: ok.net/A/b"]
    assert listed_captures(captures, entries.where("false")).where("blocked").count() == 0
    assert listed_captures(captures.where("false"), entries).count() == 0


def test_slashes_without_a_path_step_do_not_count(spark):
    day = date(2024, 1, 1)
    entries = spark.createDataFrame([("paths", p, day, True) for p in ("ok.net/en/853/", "ok.net//de///7", "Bad.org/", "/x/")],
                                    "list string, pattern string, dated date, listed boolean")
    cases = {"http://ok.net/en/853/": ["paths: ok.net/en/853"], "http://ok.net/en/853": ["paths: ok.net/en/853"],
             "http://ok.net/en//853/4": ["paths: ok.net/en/853"], "http://ok.net/en/": [], "http://ok.net/de/7": ["paths: ok.net/de/7"],
             "http://bad.org": ["paths: bad.org"], "http://x/": []}
    captures = spark.createDataFrame([(i, u, day) for i, u in enumerate(cases)], "page_id long, url string, fetched date")
    found = sorted(listed_captures(captures, entries).collect(), key=lambda r: r.page_id)
    assert [r.matches for r in found] == list(cases.values())


def test_pipeline_keeps_each_stage_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != "pieces":
            assert after.columns == docs.columns
        docs = after.checkpoint()
        assert 0 < docs.count() <= before
        before = docs.count()
