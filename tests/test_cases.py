"""Small hand-derived cases: rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tradewind.functions import stable_id
from tradewind.operators import  retrieval, signals
from tradewind.operators.ordering import assign_ids


def _opps(spark, rows):
    # made-up CRM records for the test
    cols = "ord long, id string, name string, account string, stage string, status string, " \
           "estimated_value double, close_date date, contacts array<string>, notes string"
    return spark.createDataFrame(rows, cols)


def test_stable_ids(spark):
    row = spark.range(1).select(stable_id("product", F.lit("p1")).alias("p"),
                                stable_id("review", F.lit("r1"), F.lit("o1")).alias("r")).first()
    assert row.p == "03cfcc004a75f3a4a8027f89f4ed3d31"
    assert row.r == "246d49c70ce3f74a9dafe3ceb6217504"


def test_classify_opportunities_branches(spark):
    opps = _opps(spark, [
        (1, "opp-001", "A", "Acme", "Proposal", "open", 450000.0, None, [], "Evaluating AWS and Bedrock"),
        (2, "opp-003", "C", "Acme", "Closed Won", "won", 120000.0, None, [], "aws"),
        (3, "opp-004", "D", "Acme", "Negotiation", "open", 680000.0, None, [], "nothing here"),
        (4, "opp-005", "E", "Acme", "Closed Lost", "lost", 350000.0, None, [], "lost to GCP"),
        (5, "x", "F", "Acme", "S", "open", 1.0, None, [], "urgent but approved"),
        (6, "y", "G", "Acme", "S", "won", 1234.5, None, [], ""),
        (7, "z", "H", "Acme", "S", "lost", 5.0, None, [], ""),
    ])
    got = {r.ord: r for r in signals.classify_opportunities(opps).collect()}
    assert (got[1].type, got[1].confidence, got[1].summary) == ("compete", 0.70, "A: aws signal detected")
    assert (got[2].type, got[2].summary, got[2].keyword) == ("wins", "Won: C ($120,000)", None)
    assert (got[3].type, got[3].summary) == ("others", "Active: D — Negotiation stage")
    assert (got[4].type, got[4].confidence, got[4].summary) == ("compete", 0.85, "Lost: E — competitive loss (gcp)")
    assert got[5].type == "wins"
    assert got[6].summary == "Won: G ($1,234)"
    assert (got[7].type, got[7].confidence, got[7].rule_rank) == ("losses", 0.90, 0)
    assert got[1].source == "CRM:Acme"


def test_account_briefings(spark):
    day = dt.date(2026, 1, 15)
    opps = _opps(spark, [
        (1, "a", "A", "Acme", "S", "open", 10.0, day, ["Zoe", "", "Ana"], "urgent"),
        (2, "b", "B", "ACME", "S", "open", 5.0, day - dt.timedelta(1), ["Ana"], "evaluating aws"),
        (3, "c", "C", "acme", "S", "won", 7.0, day, ["ana"], ""),
        (4, "d", "D", " acme", "S", "lost", 3.0, day, [], "lost to gcp"),
    ])
    rows = sorted(signals.account_briefings(opps, signals.classify_opportunities(opps), day).collect())
    assert [tuple(row) for row in rows] == [
        (" acme", 0, 0, 1, 0.0, None, [], 0, 1),
        ("acme", 2, 1, 0, 15.0, day, ["Ana", "Zoe", "ana"], 1, 1)]


def test_classify_texts_cases(spark):
    texts = spark.createDataFrame([
        (1, "Deal signed today. AWS was blocked. aws again", None),
        (2, "An unsuccessful review of laws", "email"),
        (3, "They chose competitor X", "chat"),
        (4, "Nothing to report.", None),
        (5, "   ", None),
    ], "ord long, text string, source string")
    got = {}
    for r in signals.classify_texts(texts).collect():
        got.setdefault(r.ord, []).append((r.rule_rank, r.type, r.summary, r.confidence))
    assert [x[1:3] for x in sorted(got[1])] == [("wins", "Deal signed today"),
                                                 ("escalations", "AWS was blocked"),
                                                 ("compete", "AWS was blocked")]
    assert [x[1] for x in sorted(got[2])] == ["wins", "compete"]
    assert [x[1] for x in sorted(got[3])] == ["losses", "compete"]
    assert got[4] == [(0, "others", "Nothing to report.", 0.30)]
    assert got[5] == [(0, "others", "   ", 0.30)]


def test_clean_questions_statuses(spark):
    # made-up request bodies for the test
    req = spark.createDataFrame([
        (1, 20, '{"question": "  hi \\u00e9 "}'), (2, 20001, '{"question": "x"}'), (3, None, '{"question": "x"}'),
        (4, 5, "not json"), (5, 2, ""), (6, 2, "[1]"), (7, 20, '{"question": 5}'), (8, 20, '{"question": null}'),
        (9, 20, '{"other": 1}'), (10, 20, '{"question": " \\t "}'),
    ], "request_id long, content_length int, body string")
    got = {r.request_id: (r.status, r.question) for r in retrieval.clean_questions(req).collect()}
    assert got == {1: ("ok", "hi é"), 2: ("too_large", None), 3: ("malformed", None), 4: ("malformed", None),
                   5: ("malformed", None), 6: ("invalid", None), 7: ("invalid", None), 8: ("invalid", None),
                   9: ("missing", None), 10: ("missing", None)}


def test_assign_ids_matches_sorted_order(spark):
    df = spark.createDataFrame([(k, f"t{(k or 0) % 3}{i}") for i, k in enumerate([5, 3, 9, 1, 7, 7, 2, None, 4])],
                               "k long, t string")
    got = assign_ids(df, "k", then_by=["t"]).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 10))
    keys = [(r.k is None, r.k or 0, r.t) for r in got]
    assert keys == sorted(keys)


def test_assign_ids_with_heavy_ties_and_nulls(spark):
    """Most rows share one key or have none; the tie-break still orders them."""
    keys = [7] * 600 + [None] * 300 + list(range(100))
    df = spark.createDataFrame([(k, i * 7919 % 1000) for i, k in enumerate(keys)], "k long, t long")
    got = assign_ids(df, "k", then_by=["t"], descending=True).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 1001))
    order = [(r.k is None, -(r.k or 0), r.t) for r in got]
    assert order == sorted(order)


def test_signal_report_orders_by_origin_before_large_ord(spark):
    names = signals.SIGNAL_COLUMNS
    row = dict.fromkeys(names)
    schema = ", ".join(f"{n} {'long' if n == 'ord' else 'int' if n == 'rule_rank' else 'string'}" for n in names)
    crm = spark.createDataFrame([tuple({**row, "ord": 2 * 10**15, "rule_rank": 1}.values())], schema)
    notes = spark.createDataFrame([tuple({**row, "ord": 3, "rule_rank": 1}.values())], schema)
    got = [(r.position, r.origin) for r in signals.signal_report(crm, notes).orderBy("position").collect()]
    assert got == [(1, 1), (2, 2)]
