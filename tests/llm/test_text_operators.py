"""Text operators against brute force on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from aerowx.llm import (item_leaks, language_ppm, piece_encoding, quality_rules, repeated_bytes, repeated_lines, shards,
                        simhash)

SCHEMA = "doc_id long, text string, part int, text_crc32 string, score string"
ODD = [None, "", " ", "\n\n", "...", "Word", "word", "a  b", "é漢🙂", "x" * 5000]


def prose(seed: int, words: int, syllables: str = "ka lo mi re tu san vel dor") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables.split(), k=r.randint(1, 3))) for _ in range(words))


def words_of(text):
    return text.lower().split()


def table(spark, texts):
    """Documents with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, i % 3, "own", "own") for i, t in enumerate(texts)], SCHEMA)


def rows_of(df, key="doc_id"):
    return sorted(df.collect(), key=lambda r: (r[key] is not None, r[key]))


def test_pieces_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    r = random.Random(3)
    texts = [*ODD, *("".join(r.choices(" ▁\n\tabcdeth.,<s>/0é漢🙂", k=r.randint(0, 60))) for _ in range(400)), prose(1, 3000)]
    for row in rows_of(piece_encoding.encode_texts(table(spark, texts), model)):
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == text.replace("▁", " ")
    assert piece_encoding.encode_texts(table(spark, []), model).count() == 0


def test_languages_are_told_apart_and_odd_texts_undetermined(spark):
    other = "ber sch ung hei ter zu ach ein"
    docs = spark.createDataFrame([(i, prose(i, 40, other if i % 2 else "ka lo mi re tu san vel dor"), "bb" if i % 2 else "aa")
                                  for i in range(200)], "doc_id long, text string, lang string")
    model = language_ppm.fit_languages(docs.where("doc_id < 100"))
    found = rows_of(language_ppm.identify(docs.where("doc_id >= 100"), model))
    assert np.mean([r.lang_pred == ("bb" if r.doc_id % 2 else "aa") for r in found]) == 1
    odd = rows_of(language_ppm.identify(table(spark, ODD), model))
    assert [r.lang_pred == "und" for r in odd] == [True] * 5 + [False] * 5
    assert all(0 <= r.score <= 1 for r in odd)
    assert language_ppm.fit_languages(docs.where("false")) is None
    assert {r.lang_pred for r in language_ppm.identify(docs, None).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution():
    tree = language_ppm.ContextTree(*np.unique(language_ppm.grams([b"abracadabra abacus", b"cab"])[0], return_counts=True))
    for context in (b"abr", b"xab", b"xyz", b"\n\n\n"):
        grams = [int.from_bytes(context + bytes([s]), "big") for s in range(256)]
        assert np.exp2(-tree.bits(np.array(grams, dtype=np.uint32))).sum() == pytest.approx(1)


def test_long_texts_are_priced_in_blocks(monkeypatch):
    texts = [b"abracadabra" * 30, b"", b"cab", b"dab" * 50]
    model = language_ppm.LanguageModel({"x": np.unique(language_ppm.grams(texts)[0], return_counts=True)})
    whole = model.bits(texts)
    monkeypatch.setattr(language_ppm, "BLOCK", 37)
    assert np.allclose(whole, model.bits(texts)) and whole[1, 0] == 0


def test_rules_separate_shouted_texts(spark):
    texts = [prose(i, 30) if i % 3 else prose(i, 30).upper().replace(" ", "!! ") for i in range(240)]
    stats = table(spark, texts + ODD).select("doc_id", *[c.alias(n) for n, c in
                                                         quality_rules.text_statistics(F.col("text")).items()])
    labelled = stats.withColumn("quality", F.when(F.col("doc_id") < 160, (F.col("doc_id") % 3 > 0).cast("int")))
    model = quality_rules.fit_rules(labelled, "quality")
    scores = {r.doc_id: r.score for r in stats.select("doc_id", model.score().alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(160, 240))
    assert len(scores) == 250 and all(0 <= s <= 1 for s in scores.values())
    unlabelled = quality_rules.fit_rules(labelled.where("false"), "quality")
    assert stats.select(unlabelled.score().alias("s")).first().s == 0.5


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    shared, r = prose(9, 400), random.Random(5)
    texts = [*ODD, shared, shared, prose(2, 80) + shared[100:900] + prose(3, 80), prose(4, 60) + shared[300:699] + prose(5, 60),
             prose(6, 20) + shared[300:700] + prose(7, 20), "ab" * 600, "".join(r.choices("ab", k=3000)), "é" * 300]
    monkeypatch.setattr(repeated_bytes, "SLICE", 1000)
    bodies = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    found = rows_of(repeated_bytes.repeated_strings(table(spark, texts)))
    assert len(found) == len(texts)
    for row, body in zip(found, bodies):
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 399):
            if count[body[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone) if not g)
        assert sum(x.end - x.start for x in row.removed) == gone.sum()
    assert repeated_bytes.repeated_strings(table(spark, [])).count() == 0


def test_a_repeated_row_counts_beside_a_text_that_overlaps_it(spark):
    shared = prose(9, 400)
    other = prose(2, 80) + shared[100:900] + prose(3, 80)
    docs = spark.createDataFrame([(1, shared), (1, shared), (2, other)], "doc_id long, text string").coalesce(1)
    found = rows_of(repeated_bytes.repeated_strings(docs))
    start = [i for i in range(len(other) - 399) if other[i:i + 400] in shared]
    assert [bytes(r.kept).decode() for r in found] == ["", "", other[:start[0]] + other[start[-1] + 400:]]


def test_common_blocks_go_from_the_later_document(spark):
    block = "\n".join(prose(i, 8) for i in range(4))
    texts = [*ODD, f"first\n{block}\nlast", f"{prose(20, 9)}\n{block}\nend", block, "Word\nmore"]
    found = rows_of(repeated_lines.drop_repeated_lines(table(spark, texts)))
    assert [r.text for r in found] == [*ODD, texts[10], f"{prose(20, 9)}\nend", "", "Word\nmore"]
    assert [r.removed_lines for r in found[10:]] == [0, 4, 4, 0]
    assert found[11].blocks[0].asDict() == {"first": 1, "last": 4, "key": 10, "line": 1}
    assert {r.score for r in found} == {"own"}
    assert repeated_lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_short_common_lines_count_with_their_neighbours(spark):
    r = random.Random(8)
    lines = [prose(100 + i, 1 + i % 7) for i in range(12)]
    texts = [lines[3], lines[4]] + [f"{lines[3]}\n{lines[4]}\n{prose(200 + i, 4)}" for i in range(9)]
    for i in range(60):
        start = r.randrange(10)
        texts.append("\n".join([prose(300 + i, 3), *lines[start:start + r.randint(1, 6)], prose(400 + i, 3)]))

    def left(n):
        """Lines in no run of ten or more words that an earlier text has."""
        own, gone = texts[n].split("\n"), set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = "\n".join(own[a:b])
                if len(run.split()) >= 10 and any(f"\n{run}\n" in f"\n{t}\n" for t in texts[:n]):
                    gone |= set(range(a, b))
        return "\n".join(x for i, x in enumerate(own) if i not in gone)

    found = rows_of(repeated_lines.drop_repeated_lines(table(spark, texts)))
    assert [r.text for r in found] == [left(n) for n in range(len(texts))]


def test_blocks_across_the_parts_of_long_documents_are_found(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "PART", 25)
    block = [f"common{i}" for i in range(12)]
    texts = ["\n".join([*(f"own{n}-{i}" for i in range(before)), *block, *(f"end{n}-{i}" for i in range(40))])
             for n, before in enumerate((18, 44, 70))]
    found = rows_of(repeated_lines.drop_repeated_lines(table(spark, texts)))
    assert [r.removed_lines for r in found] == [0, 12, 12]
    assert not any("common" in r.text for r in found[1:])


def test_blank_lines_do_not_hide_blocks_of_long_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "PART", 25)
    block = "\n\n\n".join(f"common{i}" for i in range(12))
    texts = ["\n".join([*(f"own{n}-{i}" for i in range(before)), block, *(f"end{n}-{i}" for i in range(40))])
             for n, before in enumerate((18, 44, 70, 20, 0))]
    found = rows_of(repeated_lines.drop_repeated_lines(table(spark, [*texts, "\n" * 99])))
    assert [r.removed_lines or 0 for r in found] == [0, 34, 34, 34, 34, 0]


def test_blocks_in_another_order_are_found():
    assert repeated_lines.common_blocks([1, 2, 3, 9, 4, 5], [4, 5, 0, 1, 2, 3], [5] * 6, 10) == [(0, 2, 3), (4, 5, 0)]


def test_common_blocks_equal_brute_force_where_lines_are_repeated():
    assert repeated_lines.common_blocks([1, 2], [1, 3, 1, 2], [4, 6], 10) == [(0, 1, 2)]
    r = random.Random(6)
    for _ in range(2000):
        later, earlier = (r.choices(range(r.randint(1, 6)), k=r.randint(0, 14)) for _ in range(2))
        words = [3 * line for line in later]
        common = {(a, b) for a in range(len(later)) for b in range(a + 1, len(later) + 1) if sum(words[a:b]) >= 10
                  and any(later[a:b] == earlier[j:j + b - a] for j in range(len(earlier)))}
        found = repeated_lines.common_blocks(later, earlier, words, 10)
        assert {i for a, b, _ in found for i in range(a, b + 1)} == {i for a, b in common for i in range(a, b)}
        assert all(later[a:b + 1] == earlier[j:j + b + 1 - a] and (a, b + 1) in common for a, b, j in found)


def test_repeated_lines_within_a_text_hide_no_block(spark):
    short, long, other = prose(1, 4), prose(2, 6), prose(3, 3)
    texts = [f"{short}\n{other}\n{short}\n{long}", f"{short}\n{long}\nend"]
    assert [r.text for r in rows_of(repeated_lines.drop_repeated_lines(table(spark, texts)))] == [texts[0], "end"]


def test_fingerprints_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED", 3)  # so that both ways of linking are used
    long = prose(1, 900).split()
    texts = [*ODD, *(" ".join([*long[:i], "changed", *long[i + 1:]]) for i in range(0, 900, 30)), "One two", "ONE  two"]

    def fingerprint(text):
        words = (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = rows_of(simhash.near_duplicates(table(spark, texts)))
    assert [r.fingerprint % (1 << 64) for r in found] == prints
    assert [r.component_id for r in found] == group
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_leaks_need_question_and_answer(spark):
    items = spark.createDataFrame([(1, prose(50, 20), prose(51, 6)), (2, prose(52, 25), None), (3, None, ""), (4, prose(53, 15), prose(54, 8))],
                                  "item_id long, question string, answer string")
    texts = [*ODD, f"{prose(60, 300)} {prose(50, 20)} {prose(51, 6)} {prose(61, 300)}", f"{prose(50, 20)} {prose(70, 40)}",
             prose(52, 25).upper(), prose(71, 500)]
    found = item_leaks.leaked_items(table(spark, texts), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10, 1), (12, 2)]
    assert item_leaks.leaked_items(table(spark, texts), items.where("false")).count() == 0


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 12 + i), prose(100 + i, 4)) for i in range(30)] + [(30, None, "..."), (31, "", None)],
                                  "item_id long, question string, answer string")
    docs = table(spark, [f"{prose(200 + i, 50)} {prose(i, 11 + i)} {prose(100 + i, 4)} {prose(300 + i, 50)}" for i in range(30)])

    def found():
        return {(r.doc_id, r.item_id): r.score for r in item_leaks.leaked_items(docs, items).collect()}

    whole = found()
    monkeypatch.setattr(item_leaks, "INDEXED", 8)
    assert len(whole) >= 20 and found() == pytest.approx(whole)


def test_leaks_equal_a_search_of_every_passage(spark):
    items = [(i, prose(i, 3 + 4 * i), prose(100 + i, 1 + i % 4)) for i in range(12)]
    r = random.Random(4)
    texts = []
    for i in range(60):  # items whole, with words exchanged, or with the answer far from the question
        question, answer = (list(words_of(x)) for x in items[i % 12][1:])
        for _ in range(i % 3):
            question[r.randrange(len(question))] = "xx"
        texts.append(" ".join([prose(200 + i, r.randint(0, 90)), *question, prose(300 + i, r.choice([0, 0, 5, 200])), *answer, prose(400 + i, 40)]))
    index = item_leaks.ItemIndex(items)
    want = set()
    for n, text in enumerate(texts):
        words = words_of(text)
        for i, (item, question, answer) in enumerate(index.items):
            span = 1 << (len(question + answer) - 1).bit_length()
            for passage in (words[at:at + 2 * span] for at in range(0, len(words), span)):
                score = sum(w for t, w in index.weight_in[i].items() if t in {index.terms[x] for x in passage})
                if score >= 0.6 - 1e-9 and min(item_leaks.overlap(question, passage), item_leaks.overlap(answer, passage)) >= 0.8:
                    want.add((n, item))
    found = item_leaks.leaked_items(table(spark, texts), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 20


def test_a_long_item_does_not_change_what_others_find(spark):
    schema = "item_id long, question string, answer string"
    items = [(1, prose(1, 12), prose(2, 2)), (2, prose(3, 20), prose(4, 3))]
    texts = [f"{prose(1, 12)} {prose(9, 1500)} {prose(2, 2)}", f"{prose(8, 300)} {prose(3, 20)} {prose(4, 3)} {prose(7, 50)}"]

    def found(items):
        return {(r.doc_id, r.item_id) for r in item_leaks.leaked_items(table(spark, texts), spark.createDataFrame(items, schema)).collect()}

    other = "ber sch ung hei ter zu ach ein"
    assert found(items) == found([*items, (3, prose(5, 3000, other), prose(6, 5, other))]) == {(1, 2)}


def test_search_retrieves_what_direct_scoring_does():
    index = item_leaks.ItemIndex([(i, prose(i, 20), "") for i in range(120)])
    r = random.Random(8)
    for _ in range(200):
        words = prose(r.randrange(120), 20).split()
        terms = {index.terms[w] for w in r.sample(words, r.randint(5, 20)) + prose(r.randrange(999), 30).split()} - {-1}
        scores = [sum(w for t, w in own.items() if t in terms) for own in index.weight_in]
        assert {i for i, _ in index.retrieve(terms)} == {i for i, s in enumerate(scores) if s >= index.least - 1e-9}


def test_shards_are_contiguous_and_balanced(spark):
    texts = [*ODD, *(prose(i, i % 50) for i in range(400))]
    found = sorted(shards.contiguous_shards(table(spark, texts), 7).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in found] == [len((t or "").encode()) + 16 for t in texts]
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    total, largest = sum(r.size for r in found), max(r.size for r in found)
    for shard in range(7):
        rows = [r for r in found if r.shard == shard]
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - total / 7) <= largest
    assert shards.contiguous_shards(table(spark, []), 7).count() == 0


def test_repeated_passages_go_from_400_bytes_on(spark):
    """Passages of over 50 words, of which some are shorter and some longer than the strings that are removed."""
    passages = [prose(i, 55 + 5 * i, "a b cd ef ghi") for i in range(12)]
    assert min(map(len, passages)) < 400 < max(map(len, passages))
    texts = [f"{prose(100 + i, 60)} {passages[i % 12]} {prose(200 + i, 60)}" for i in range(36)]
    raw = [t.encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    for row in repeated_bytes.repeated_strings(table(spark, texts), 400).collect():
        text, gone = raw[row.doc_id], bytearray(len(raw[row.doc_id]))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(run["end"] - run["start"] for run in row.removed) == sum(gone)
