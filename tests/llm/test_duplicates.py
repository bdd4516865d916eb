"""Near duplicates, repeated strings and benchmark leaks against brute force. All texts are made up."""

import random

import numpy as np
import pytest

from tradewind.llm import decontaminate, repeats, simhash, suffix_array
from tradewind.llm.components import connected_components


def groups_of(nodes, linked):
    """Smallest member reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert got == groups_of([n for e in links[:-1] for n in e], links[:-1])


@pytest.mark.parametrize("crowd", [200, 3])
def test_fingerprint_links_equal_all_pairs(spark, crowd):
    rng = random.Random(3)
    prints = set()
    for size in [250] + [3] * 60:
        base = rng.getrandbits(64)
        for _ in range(size):
            value = base
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = dict(map(tuple, connected_components(simhash.links(table, crowd=crowd)).collect()))
    pairs = [(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    assert {p: got.get(p, p) for p in prints} == groups_of(prints, pairs)


def test_thresholds_are_the_cheapest_that_cover():
    costs = np.array([[[0, 5, 9, 20], [0, 1, 2, 30], [0, 8, 9, 10]]], float)
    # all ways to sum to 0 cost: (-1, 1, 0) 10, (-1, 0, 1) 10, (0, 1, -1) 7, (1, 0, -1) 10, (0, 0, 0) 14, (2, -1, -1) 20, ...
    assert simhash.allocate(costs, 0).tolist() == [[0, 1, -1]]


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    parts = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert parts[2] == parts[3] == parts[7] == ("0" * 16, 2)
    assert parts[4] == (parts[1][0], 1)
    kept = simhash.keep_one_per_group(odd_docs)
    ids = sorted(r.doc_id or 0 for r in kept.collect())
    assert ids.count(5) == 2 and len(ids) == len(set(ids)) + 1  # its two texts differ
    assert {0, 1, 2} <= set(ids) and not {3, 4, 7} & set(ids)
    assert kept.columns == odd_docs.columns and simhash.near_duplicates(no_docs).count() == 0


def test_texts_of_one_id_are_kept_or_dropped_on_their_own(spark):
    rng = random.Random(4)
    first, *own = [" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(7)]
    rows = [(1, first), (2, first), *((2, text) for text in own), (2, own[0]), (3, own[1])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, first), *((2, text) for text in own)])


def test_copies_without_an_id_keep_one(spark):
    rows = [(None, "one two three four")] * 5 + [(None, "a b c d e"), (9, "a b c d e"), (None, None), (None, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "one two three four"), (9, "a b c d e")]


def test_suffix_order_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 20])) + 1 for _ in range(rng.randrange(60))] * rng.choice([1, 3]) + [0]
        order = suffix_array.suffix_array(np.array(text), 200).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.common_prefixes(np.array(text), np.array(order), 10)
        for k in range(1, len(order)):
            a, b = text[order[k - 1]:], text[order[k]:]
            assert shared[k] == min(10, next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 10))


def brute_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = sum(1 for i, c in enumerate(covered) if c and not (i and covered[i - 1]))
        out[doc_id] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered) if not c))
    return out


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(2)

    def noise(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [noise(n) for n in (99, 100, 101, 150, 400)]
    rows = [(i, "".join(rng.choice([noise(rng.randrange(80)), rng.choice(passages), "ab" * rng.randrange(200),
                                    rng.choice(passages)[rng.randrange(60):]]) for _ in range(rng.randrange(6))))
            for i in range(150)] + [(150, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute_repeats(rows)


def test_repeated_strings_on_odd_rows(odd_docs, no_docs):
    rows = repeats.remove_repeats(odd_docs).collect()
    left = {r.doc_id: len(r.kept) for r in rows}
    assert len(rows) == 12 and left[4] == 0 and left[2] == 0 and left[9] == 1
    assert repeats.remove_repeats(no_docs).count() == 0


def test_leaks_with_edits_reach_the_target_recall():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(14, 60)))) for i in range(100)]
    searcher, found = decontaminate.Searcher(items), 0
    for key, text in items * 2:
        edited = text.split()
        for _ in range(len(edited) // 5):
            place = rng.randrange(len(edited))
            edited[place:place + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
        doc = searcher.encode(" ".join(rng.choices(words, k=40) + edited + rng.choices(words, k=40)))
        found += any(leak[1] == key for leak in searcher.leaks([doc]))
    assert found >= 0.9 * 2 * len(items)


@pytest.mark.parametrize("length", [15, 100, 300, 1000])
def test_long_items_are_found_with_all_allowed_edits(length):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=length))) for i in range(20)]
    searcher = decontaminate.Searcher(items)
    for key, text in items:
        edited = text.split()
        for place in rng.sample(range(1, length - 1), length // 5):
            edited[place] = "other"
        doc = searcher.encode(" ".join(rng.choices(words, k=40) + edited + rng.choices(words, k=40)))
        assert list(searcher.leaks([doc])) == [(0, key, 40, length // 5)]


def test_short_items_are_found_as_exact_phrases():
    searcher = decontaminate.Searcher([(1, "one two three four"), (2, "four five"), (3, "!")])
    docs = [searcher.encode(text) for text in ("so One, two: three four five", "one two four", "", "three four")]
    assert sorted(searcher.leaks(docs)) == [(0, 1, 1, 0), (0, 2, 4, 0)]


def test_leaks_equal_a_comparison_at_every_start():
    rng = random.Random(2)

    def distance(item, words):
        row = list(range(len(words) + 1))
        for i, word in enumerate(item, 1):
            diagonal, row[0] = row[0], i
            for j, other in enumerate(words, 1):
                diagonal, row[j] = row[j], min(diagonal + (word != other), row[j] + 1, row[j - 1] + 1)
        return min(row)

    for kinds in [4, 8, 30] * 20:
        words = [f"w{i}" for i in range(kinds)]
        items = [rng.choices(words, k=rng.randrange(5, 30)) for _ in range(4)]
        docs = [rng.choices(words, k=rng.randrange(60)) for _ in range(4)]
        searcher = decontaminate.Searcher([(i, " ".join(item)) for i, item in enumerate(items)])
        places = {(row, i): min(((distance(item, doc[start:]), start) for start in range(len(doc))), default=(99, 0))
                  for row, doc in enumerate(docs) for i, item in enumerate(items)}
        assert sorted(searcher.leaks([searcher.encode(" ".join(doc)) for doc in docs])) == sorted(
            (row, i, start, edits) for (row, i), (edits, start) in places.items() if edits <= len(items[i]) // 5)


def test_edit_distance_to_a_prefix():
    assert decontaminate.edit_distance([1, 2, 3, 4], [1, 2, 9, 3, 4, 7, 7], 2) == 1
    assert decontaminate.edit_distance([1, 2, 3], [4, 5, 6, 7], 1) == 2


def test_leaks_on_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "Alpha beta, epsilon KAPPA rho tau"), (2, None), (3, "uno"), (4, "")],
                                  "item_id long, text string")
    story = spark.createDataFrame([(1, "so: alpha beta epsilon kappa rho tau!"), (2, None), (3, "uno")],
                                  "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word, r.distance) for r in decontaminate.find_leaks(story, items).collect()] \
        == [(1, 1, 1, 0), (3, 3, 0, 0)]
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(odd_docs, items.limit(0)).count() == 0
