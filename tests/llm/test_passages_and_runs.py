"""Shared passages and periodic runs against brute force. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tradewind.llm.difference_cover import COVER, PERIOD, STEPS
from tradewind.llm.periodic_runs import periodic_runs
from tradewind.llm.queries import strongest_runs
from tradewind.llm.shared_passages import remove_shared_passages


def test_any_two_places_reach_the_cover_together():
    for i in range(PERIOD):
        for j in range(PERIOD):
            assert {(i + STEPS[i, j]) % PERIOD, (j + STEPS[i, j]) % PERIOD} <= set(COVER)


def removed_words(rows, length):
    """Words left per row, by looking at every passage."""
    low = float("-inf")
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, float("inf")), low if doc is None else doc)
    result = []
    for doc, text in rows:
        words = (text or "").split()
        gone = {k for i in range(len(words) - length + 1)
                if first[tuple(words[i:i + length])] < (low if doc is None else doc) for k in range(i, i + length)}
        result.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("length", [31, 50])
def test_shared_passages_equal_brute_force(spark, length):
    rng = random.Random(length)
    passages = [[f"p{n}-{rng.randrange(40)}" for _ in range(rng.randrange(25, 130))] for n in range(12)]
    rows = []
    for doc in range(150):
        words = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            at = rng.randrange(10)
            words += [f"own{rng.randrange(9999)}" for _ in range(rng.randrange(40))] + passage[at:at + rng.randrange(20, 130)]
        rows.append((doc, " \t".join(words)))
    rows += [(3, rows[7][1]), (7, rows[7][1]), (None, rows[8][1]), (None, rows[9][1]), (200, "la " * 500), (201, "la " * 90),
             (202, None), (203, ""), (204, " ".join(["x"] * 49)), (205, " ".join(["x"] * 49))]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_words int").repartition(6)
    got = remove_shared_passages(table, length)
    assert sorted(map(tuple, got.collect()), key=repr) == removed_words(rows, length)


def test_shared_passages_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, remove_shared_passages(odd_docs).collect()), key=repr) == removed_words(rows, 50)
    assert remove_shared_passages(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_shared_passages(odd_docs, length=30)


def all_runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, repeats * period):
                found.setdefault((i, j - i + period), period)
            i = max(i + 1, j)
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_text(rng):
    kinds, words = rng.choice([1, 2, 3, 30]), []
    for _ in range(rng.randrange(12)):
        piece = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 45))]
        words += (piece * rng.randrange(1, 9))[:rng.randrange(1, 250)]
    return " ".join(words)


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b " * 3000, "é ü " * 4] + [periodic_text(rng) for _ in range(300)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(3)
    for row in table.select("text", periodic_runs(spark, F.col("text")).alias("found")).collect():
        words = (row.text or "").split()
        want = all_runs(words) if len(words) < 6000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row.found.runs] == want and row.found.n_words == len(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_strongest_run_breaks_ties_by_start(spark, no_docs):
    text = "a b " * 4 + "x " + "c d " * 4 + "y " + "e e e e e z"
    row = strongest_runs(spark.createDataFrame([(1, text), (1, None)], "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in row] == [(1, 2, 0, 8, 2, 4000), (1, 0, None, None, None, None)]
    assert strongest_runs(no_docs).collect() == []
