"""Large JSON objects, written in pieces and read back. All values are made up."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradewind.plans import signals
from tradewind.session import new_run_dir
from tradewind.sources.json_documents import json_values, read_object, write_object


def leaves(value, path=""):
    if isinstance(value, (dict, list)):
        inner = value.items() if isinstance(value, dict) else enumerate(value)
        return {k: v for name, part in inner for k, v in leaves(part, f"{path}.{name}" if path else str(name)).items()}
    if value is None or isinstance(value, bool):
        return {}
    return {path: (value, None) if isinstance(value, str) else (None, float(value))}


def values_of(rows):
    found = [(r.path, (r.text_value, r.number_value)) for r in json_values(rows).collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def joined(path):
    return json.loads("".join(f.read_text() for f in sorted(Path(path.removeprefix("file:")).glob("part-*"))))


@pytest.mark.parametrize("elements", [
    [], [{}], [{"t": 'q"uo\\te', "n": 1.5}, {"t": "line\nbreak\r\n ", "deep": [[], [1, [2, {"x": "é—😀"}]]]}],
    [{"i": i, "text": " padded ", "none": None, "yes": True} for i in range(500)]])
def test_objects_come_back_value_by_value(spark, elements):
    path = f"{new_run_dir(spark, 'object')}/o"
    frame = spark.createDataFrame([('{"a": {"b": -2, "list": [', ']}, "end": "z,"}')], "start string, end string")
    rows = spark.createDataFrame([(i, json.dumps(e, ensure_ascii=False)) for i, e in enumerate(elements, 1)], "place long, json string")
    write_object(frame, rows.repartition(3), path)
    whole = {"a": {"b": -2, "list": elements}, "end": "z,"}
    assert joined(path) == whole
    assert values_of(read_object(spark, path, "a.list")) == leaves(whole)


def test_single_values_and_empty_tables(spark):
    rows = spark.createDataFrame([("x", '"text"'), ("y", "3"), ("z", "null"), ("w", "[]")], "path string, json string")
    parsed = rows.select("path", F.parse_json("json").alias("value"))
    assert values_of(parsed) == {"x": ("text", None), "y": (None, 3.0)}
    assert values_of(parsed.limit(0)) == {}


def test_the_digest_lists_every_signal_in_order(spark):
    folder, target = os.path.join(data_root(), "sf0.001"), new_run_dir(spark, "digest")
    got = {r.path: (r.text_value, r.number_value) for r in signals.daily_digest_json(spark, folder, target=target).collect()}
    digest = joined(f"{target}/digest")
    assert got == leaves(digest)
    expected = signals.classify_opportunities(spark, folder).orderBy("ord").select("type", "source", "summary", "confidence")
    assert digest["signal_report"]["signals"] == [r.asDict() for r in expected.collect()]
    assert digest["date"] == "2026-01-15" and digest["generated_at"] == "2026-01-15T09:00:00+00:00"
    assert digest["summary"] == signals.deal_summary(spark, folder).first().asDict()
    assert digest["signal_report"]["total_signals"] == len(digest["signal_report"]["signals"])
    assert digest["top_actions"] == [a.asDict() for a in signals.daily_digest(spark, folder).first().top_actions]
