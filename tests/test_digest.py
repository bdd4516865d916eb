"""Digest, opportunity queries and the digest's JSON output on hand-built rows."""

import datetime as dt
import json
import os

import pytest

from tradewind.operators import signals
from tradewind.sources import files


def _opps(spark):
    # made-up CRM records for the test
    rows = [
        (1, "opp-001", "A", "Acme", "Proposal", "open", 450000.0, dt.date(2025, 6, 1), [], "aws and bedrock"),
        (2, "opp-002", "B", "Beta", "Qualification", "open", 280000.0, dt.date(2025, 7, 1), [], "Databricks"),
        (3, "opp-003", "C", "Ação", "Closed Won", "won", 120000.0, None, [], ""),
        (4, "opp-004", "D", "Acme", "Negotiation", "open", 680000.0, dt.date(2025, 7, 2), [], "nothing"),
        (5, "opp-005", "E", " acme", "Closed Lost", "lost", 350000.0, None, [], "lost to gcp"),
    ]
    return spark.createDataFrame(rows, "ord long, id string, name string, account string, stage string, "
                                       "status string, estimated_value double, close_date date, "
                                       "contacts array<string>, notes string")


def test_digest_counts_and_actions(spark, tmp_path):
    now = dt.datetime(2026, 1, 15, 8, 0)
    row = signals.daily_digest(_opps(spark), "2026-01-15", now).first()
    assert (row.total_opportunities, row.open, row.won, row.lost, row.total_pipeline_value) == \
        (5, 3, 1, 1, 1410000.0)
    assert row.signal_counts == {"wins": 1, "compete": 3, "others": 1}
    assert [(a.priority, a.action.split(":")[0]) for a in row.top_actions] == [
        ("medium", "Review competitive signal"), ("medium", "Review competitive signal"),
        ("medium", "Review competitive signal"), ("low", "Celebrate win")]
    assert row.generated_at == now
    out = str(tmp_path / "digest")
    files.write_json(signals.daily_digest(_opps(spark), "2026-01-15", now), out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.endswith(".json"))
    assert "Ação" in text and json.loads(text)["signal_counts"]["compete"] == 3


def test_query_filters_and_rejects_unknown_status(spark):
    opps = _opps(spark)
    got = signals.query_opportunities(opps, "OPEN", ["ACME"]).collect()
    assert [r.id for r in got] == ["opp-001", "opp-004"]
    assert [r.position for r in got] == [1, 2]
    assert signals.query_opportunities(opps, "all", None, top=500).count() == 5
    with pytest.raises(ValueError):
        signals.query_opportunities(opps, "pending")


def test_closing_soon_inclusive_window(spark):
    got = signals.closing_soon(_opps(spark), "2025-06-01", 30).collect()
    assert [(r.id, r.days_left) for r in got] == [("opp-001", 0), ("opp-002", 30)]
