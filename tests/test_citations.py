"""Answers and the documents they cite, as of the time they were written. All rows are made up."""

import datetime as dt

from tradewind.operators.citations import outdated_answers

VERSIONS = "id string, since timestamp, place long, title string, content string"
INSIGHTS = "id long, agent_name string, created_at timestamp, source_docs array<string>"


def day(n):
    return dt.datetime(2026, 1, n)


def test_cited_documents_are_compared_as_of_the_answer(spark):
    versions = spark.createDataFrame([
        ("same", None, 0, "t", "a"), ("same", day(5), 1, "t", "a"),
        ("back", None, 0, "t", "a"), ("back", day(5), 2, "t", "b"), ("back", day(9), 3, "t", "a"),
        ("null", None, 0, None, "a"), ("null", day(5), 4, "", "a"),
        ("late", day(5), 5, "t", "a"), ("late", day(5), 6, "t", "z"),  # the later upload of a batch counts
    ], VERSIONS)
    insights = spark.createDataFrame([
        (1, "x", day(2), ["same", "back", "same", None]),  # back was changed and changed back
        (2, "x", day(6), ["back", "late"]),
        (3, "x", day(2), ["null", "late", "gone"]),
        (4, "x", day(5), ["late", "null"]),  # written at the very time of the upload
        (5, "x", day(2), []), (6, "x", day(2), None), (7, "x", day(9), ["back"]),
    ], INSIGHTS)
    got = {r.id: (r.cited, r.changed, r.missing) for r in outdated_answers(insights, versions).collect()}
    assert got == {2: (2, 1, 0), 3: (3, 2, 1)}
    assert outdated_answers(insights, versions.limit(0)).count() == 5
    assert outdated_answers(insights.limit(0), versions).count() == 0
