"""Phrase mining, edit walks and whitening against plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from aerowx.llm import edit_walks, phrases, whitening

ODD = [None, "", " \t ", "\n\n", "a.b,c", "É É É", "x" * 5000, "A\x1cb A\x1cb", "漢 字 🙂"]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(("ka", "lo", "mi", "Re", "tu", "san")) + r.choice((" ", "  ", "\t", " ", " ", ". ", "\n")) for _ in range(words))


def plain_collocations(rows, longest, support, top):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    seen, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(low)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in seen.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in frequent.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, cut = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark):
    rows = [*((t, "aa") for t in ODD), *((prose(i, 300), (None, "aa", "bb")[i % 3]) for i in range(40)), *[("To be, or not to be", "bb")] * 30]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(5)
    found = phrases.collocations(docs, longest=4, support=20, top=50, shards=3)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 20, 50)
    assert phrases.collocations(docs.where("false")).count() == 0


def test_collocations_do_not_depend_on_how_texts_are_grouped(spark):
    rows = [(prose(i, 200), "aa") for i in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    whole = sorted(phrases.collocations(docs, support=10).collect())
    assert whole == sorted(phrases.collocations(docs.coalesce(1), support=10, shards=1).collect())


def test_fingerprints_stay_alike_under_edits(spark):
    texts = [*ODD, *(prose(i, 400) for i in range(20))]
    texts += [t[:700] + " inserted " + t[700:] for t in texts[-20:]] + [texts[-1]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    prints = docs.withColumn("fingerprint", edit_walks.text_fingerprint("text"))
    shown = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert shown[0] == shown[1] and shown[28] == shown[49] and {len(p) for p in shown.values()} == {edit_walks.SAMPLES}
    alike = [edit_walks._agreeing([shown[9 + i]], [shown[29 + i]])[0] / edit_walks.SAMPLES for i in range(20)]
    apart = [edit_walks._agreeing([shown[9 + i]], [shown[30 + i]])[0] / edit_walks.SAMPLES for i in range(19)]
    assert np.mean(alike) > 0.7 and max(apart) < 0.5
    assert edit_walks.near_texts(prints.where("false")).count() == 0


def test_long_texts_are_walked_in_stretches(monkeypatch):
    text = prose(5, 3000)
    whole = edit_walks.walk_fingerprint(text)
    monkeypatch.setattr(edit_walks, "STRETCH", 100)
    assert edit_walks.walk_fingerprint(text) == whole


def test_near_texts_are_the_components_of_all_pairs(spark, monkeypatch):
    r = random.Random(1)
    shown = []
    for _ in range(12):  # groups of fingerprints that differ in a few digits, some of them in chains
        digits = [r.choice("0123456789abcdef") for _ in range(edit_walks.SAMPLES)]
        for _ in range(r.randint(1, 12)):
            digits[r.randrange(edit_walks.SAMPLES)] = r.choice("0123456789abcdef")
            shown.append("".join(digits))
    shown += shown[:5]
    monkeypatch.setattr(edit_walks, "BUCKET", 6)  # so that groups are dealt out in parts
    group = list(range(len(shown)))
    for i, a in enumerate(shown):
        for j, b in enumerate(shown):
            if sum(x == y for x, y in zip(a, b)) >= 0.9 * edit_walks.SAMPLES:
                group = [group[i] if g == group[j] else g for g in group]
    want = {i: min(j for j, h in enumerate(group) if h == g) for i, g in enumerate(group)}
    prints = spark.createDataFrame(list(enumerate(shown)), "doc_id long, fingerprint string")
    assert dict(map(tuple, edit_walks.near_texts(prints, 0.9).collect())) == want


def test_whitening_equals_plain_algebra(spark):
    r = np.random.default_rng(2)
    good = (r.standard_normal((150, 6)) @ r.standard_normal((6, 6))).tolist()
    rows = [*good, *good[:40], None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, n int")
    found = whitening.whitened_vectors(vectors, components=4).collect()
    x = np.floor(64 * np.array([*good, *good[:40]])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    white = (x - total / n) @ (directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(found) == 4 * len(x)
    for row in found:
        assert row.n == n and int(row.deviation) == ((n * x[row.vec_id] - total) ** 2).sum()
        assert abs(abs(row.whitened) - abs(white[row.vec_id, row.component - 1])) < 1e-8
        assert abs(row.explained - values[-row.component] / values.sum()) < 1e-9 and row.identity_error < 1e-9


def test_whitening_of_wide_ranges_and_flat_tables(spark):
    schema = "vec_id long, embedding array<double>"
    wide = spark.createDataFrame([(i, [1e12 * (i % 7), float(i % 5), 1.0]) for i in range(70)], schema)
    found = whitening.whitened_vectors(wide).collect()
    assert {r.component for r in found} <= {1, 2} and max(r.deviation for r in found) > 1 << 63
    assert whitening.whitened_vectors(wide.where("vec_id = 3")).count() == 0
    assert whitening.whitened_vectors(wide.where("false")).count() == 0
