"""Quality rules, near duplicates and decontamination against plain versions of themselves."""

import random

import pytest
from pyspark.sql import functions as F

from stratocast.llm import decontamination, near_dups, quality
from stratocast.llm.components import connected_components
from stratocast.llm.near_dups import least_matches


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n)]


def edited(base, seed, changes):
    draw, out = random.Random(seed), list(base)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return out


def shingle_set(text, width=5):
    found = (text or "").lower().split()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def plain_components(rows, percent):
    least = {i: i for i, _ in rows}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    sets = [(i, shingle_set(text)) for i, text in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and len(a & b) * 100 >= percent * len(a | b):
                x, y = top(i), top(j)
                least[max(x, y)] = min(x, y)
    return {i: top(i) for i, _ in rows}


@pytest.fixture(scope="module")
def families():
    rows, n = [], 100
    for seed in range(6):
        base = words(seed, 150)
        for copy in range(12):
            rows.append((n, " ".join(edited(base, copy, copy // 2))))
            n += 7 if copy % 3 else -5
    rows = [(i, text) for i, text in dict(rows).items()]
    return rows + [(1, None), (2, ""), (3, " \n\t"), (4, "four words stand here"), (5, "Four  words\nstand here"), (6, "one")]


@pytest.mark.parametrize("bound, most", [("BLOCK_TEXTS", near_dups.BLOCK_TEXTS), ("BLOCK_TEXTS", 5), ("BLOCK_SHINGLES", 400)])
def test_near_duplicates_equal_all_pairs(documents, families, monkeypatch, bound, most):
    monkeypatch.setattr(near_dups, bound, most)
    got = near_dups.near_duplicates(documents(families)).collect()
    assert {r.doc_id: r.component_id for r in got} == plain_components(families, near_dups.SIMILARITY)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingle_set(t)) for i, t in families}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_tables(documents, spark):
    assert near_dups.near_duplicates(documents([])).count() == 0
    twice = documents([(7, "the same five words here"), (7, "the same five words here"), (None, "the same five words here")])
    got = near_dups.near_duplicates(twice.withColumnRenamed("n_chars", "component_id")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (7, 7, True), (7, 7, True)]


def test_near_duplicates_of_an_id_with_two_texts(documents):
    one, two = words(31, 90), words(32, 90)
    rows = [(7, " ".join(one)), (7, " ".join(two)), (8, " ".join(one[:-1])), (9, " ".join(two[:-1])), (10, " ".join(words(33, 90)))]
    got = near_dups.near_duplicates(documents(rows)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(7, 7), (8, 7), (9, 7), (10, 10)}


def test_keep_one_of_each_drops_repeated_rows(documents):
    docs = documents([(1, "a b c d e f")] * 3 + [(1, "other words under the same id"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None), (3, None)])
    got = near_dups.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "a b c d e f"), (1, "a b c d e f"), (1, "other words under the same id"), (3, "")]


def test_keep_one_of_each_judges_texts_of_one_id_apart(documents):
    copied, own = "these words stand under two ids", "these only under the second one"
    got = near_dups.keep_one_of_each(documents([(3, copied), (5, copied), (5, own), (5, own)]).withColumnRenamed("source", "_id")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(3, copied), (5, own)]


def test_keep_one_of_each_keeps_columns(documents):
    docs = documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, "something else")])
    got = near_dups.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 3]


def test_fewest_matches_rise_with_signature_and_stay_below_expectation():
    fewest = [least_matches(n, 0.85, 1e-6) for n in near_dups.BATCHES]
    assert fewest == sorted(fewest)
    assert all(m < 0.85 * n for m, n in zip(fewest, near_dups.BATCHES, strict=True))
    assert least_matches(256, 0.85, 1e-2) > least_matches(256, 0.85, 1e-9)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50, 80)] + [(99, i) for i in range(90, 99)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 50 for i in range(51, 81)} | {i: 90 for i in range(91, 100)}


def test_quality_measures(documents):
    text = "one two three x\n\none two three x\n # $ é"
    row = quality.measure(documents([(1, text), (2, None), (3, " \n ")])).orderBy("doc_id").collect()
    assert [row[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [11, 27, 2, 1, 8]
    assert all(not r[c] for r in row[1:] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def test_quality_cutoffs_follow_the_group(documents):
    plain = [(i, " ".join(words(i, 80)), "en", "essays", 0) for i in range(40)]
    tables = [(100 + i, " | ".join(words(i, 80)), "en", None, 0) for i in range(40)]
    odd = [(900, " | ".join(words(900, 80)), "en", "essays", 0), (901, "short text", "en", "essays", 0), (902, None, None, None, 0)]
    docs = documents(plain + tables + odd)
    old, quality.LEAST_TEXTS = quality.LEAST_TEXTS, 20
    try:
        got = quality.keep_good(docs)
        assert got.columns == docs.columns
        assert {r.doc_id for r in got.collect()} == {r[0] for r in plain + tables}
    finally:
        quality.LEAST_TEXTS = old
    assert quality.keep_good(documents([])).count() == 0


def test_quality_cutoffs_of_small_sources(documents):
    essays = [(i, " ".join(words(i, 60)), "en", "essays", 0) for i in range(800)]
    tables = [(1000 + i, " | ".join(words(i, 60)), "en", "many" if i < 199 else "some", 0) for i in range(229)]
    lone = [(2000, " | ".join(words(5, 60)), "en", "lone", 0)]
    assert {r.doc_id for r in quality.keep_good(documents(essays + tables + lone)).collect()} == {r[0] for r in essays + tables}


def test_leaks_equal_plain_containment(documents, spark):
    items = [(i, " ".join(words(1000 + i, 12 + 9 * i))) for i in range(9)] + [(50, None), (51, ""), (52, "tiny item")]
    docs = [(i, " ".join(words(i, 3000 if i % 2 else 40) + items[i][1].split() + words(i + 70, 100))) for i in range(9)]
    docs += [(20, " ".join(edited(items[8][1].split(), 1, 2))), (21, " ".join(words(21, 500))), (22, None), (23, ""), (24, "Tiny item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {
        (d, i) for d, text in docs for i, item in items
        if (wanted := shingle_set(item)) and len(wanted & shingle_set(text)) >= decontamination.CONTAINMENT * len(wanted)
    }
    got = decontamination.leaked_items(documents(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(expected) >= 11
    kept = decontamination.drop_leaks(documents(docs), benchmark)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert decontamination.drop_leaks(documents(docs), benchmark.limit(0)).count() == len(docs)
    assert decontamination.leaked_items(documents([]), benchmark).count() == 0


def test_leaks_of_repeated_texts_and_a_full_filter(documents, spark, monkeypatch):
    item, other = " ".join(words(1, 30)), " ".join(words(2, 9))
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, other)], "item_id long, text string")
    docs = documents([(1, f"a b {item}"), (2, f"a b {item}"), (2, other), (3, " ".join(words(3, 90)))]).withColumn("digest", F.lit("kept"))
    # With so few bits most keys pass, and the joins alone decide.
    monkeypatch.setattr(decontamination, "FILTER_BITS", 18)
    got = decontamination.leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0)]
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and [(r.doc_id, r.digest) for r in kept.collect()] == [(3, "kept")]
