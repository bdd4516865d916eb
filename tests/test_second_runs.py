"""Log jobs run twice on the same locations; JSON texts with exactly one value. All rows are made up."""

import datetime as dt
import uuid

import pytest
from tradewind.operators import logs as log_ops
from tradewind.operators import retrieval
from tradewind.plans import logs
from tradewind.plans.retrieval import enrichment_block
from tradewind.session import new_run_dir

NOW = dt.datetime(2026, 7, 1)


@pytest.fixture()
def folder(spark):
    path = new_run_dir(spark, "tables")
    day = "timestamp'2026-01-01' + make_interval(0, 0, 0, int(id))"
    spark.range(1, 7).selectExpr(
        "id", f"{day} created_at", "'a' agent_name", "'q' question", "'r' answer", "array('d') source_docs",
        "'{}' metadata", "false synced_to_fabric").write.parquet(f"{path}/agent_insights.parquet")
    spark.range(1, 8).selectExpr(
        "id", f"{day} created_at", "'t' analysis_type", "'s' result_summary", "'{}' result_data",
        "'' fabric_workspace", "false consumed").write.parquet(f"{path}/analytical_results.parquet")
    spark.range(1, 3).selectExpr(
        "id exchange_id", f"{day} asked_at", "'w' workspace", "'q' question", """'{"a": 1}' response""",
    ).write.parquet(f"{path}/agent_exchanges.parquet")
    return path


def test_sync_goes_on_with_the_next_batch(spark, folder):
    target = f"{folder}/{uuid.uuid4().hex}"
    first = [r.id for r in logs.sync_insights(spark, folder, target, limit=3).collect()]
    second = sorted(r.id for r in logs.sync_insights(spark, folder, target, limit=3).collect())
    assert sorted(first) == [1, 2, 3] and second == [1, 2, 3, 4, 5, 6]


def test_backlog_drain_goes_on_after_an_earlier_sync(spark, folder):
    target = f"{folder}/{uuid.uuid4().hex}"
    logs.sync_insights(spark, folder, target, limit=2)
    for _ in range(2):
        assert sorted(r.id for r in logs.drain_insight_backlog(spark, folder, target, limit=3).collect()) == [1, 2, 3, 4, 5, 6]
    assert spark.read.parquet(f"{target}_acks").count() == 6


def test_written_back_results_continue_their_ids(spark, folder):
    target = f"{folder}/written"
    runs = [[r.id for r in logs.write_back_agent_results(spark, folder, NOW, target).orderBy("id").collect()]
            for _ in range(2)]
    assert runs == [[8, 9], [10, 11]]
    assert spark.read.parquet(target).count() == 4


def test_consumed_results_stay_out_of_the_next_enrichment(spark, folder):
    acks = f"{folder}/consumed"
    assert enrichment_block(spark, folder, acks).first().result_ids == [7, 6, 5, 4, 3]
    logs.mark_results_consumed(spark, folder, acks)
    assert enrichment_block(spark, folder, acks).first().result_ids == [2, 1]


def test_next_id_looks_at_every_log(spark):
    log = spark.range(5)
    assert log_ops.next_id(log, None) == 5 and log_ops.next_id(log, spark.range(9)) == 9
    assert log_ops.next_id(log.filter("id > 9"), None) == 1


def test_an_absent_table_does_not_stop_the_others(spark, folder):
    target = f"{folder}/snapshots"
    for written in (6, 0):
        report = {r.table_name: (r.status, r.rows_written)
                  for r in logs.sync_order_snapshots(spark, folder, ["orders", "agent_insights"], target).collect()}
        assert report == {"orders": ("error", 0), "agent_insights": ("success" if written else "empty", written)}


def test_question_bodies(spark):
    rows = [(1, '{"question": " a "}'), (2, '{"question": "a"} tail'), (3, '{"question": "x", "question": "b"}'), (4, "[]")]
    df = spark.createDataFrame([(i, 10, body) for i, body in rows], "request_id long, content_length int, body string")
    got = {r.request_id: (r.status, r.question) for r in retrieval.clean_questions(df).collect()}
    assert got == {1: ("ok", "a"), 2: ("malformed", None), 3: ("ok", "b"), 4: ("invalid", None)}


def test_review_scores_that_only_look_like_numbers(spark):
    names = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "line_no"]
    df = spark.createDataFrame([(s, "o", s, "", "m", i) for i, s in enumerate(["NaN", "5d", "4", "Infinity", ""])], names)
    got = {r.line_no: (r.score, r.content) for r in retrieval.review_documents(df).collect()}
    assert [got[i][0] for i in range(5)] == [0.0, 0.0, 4.0, 0.0, 0.0]
    assert got[2][1] == "Review (score 4.0/5): No title. m"


def test_question_coverage(spark):
    day, later = dt.datetime(2026, 1, 1, 23, 59), dt.datetime(2026, 1, 2)
    asked = spark.createDataFrame([(1, day, "Red chair"), (2, day, "???"), (3, day, "blue"), (4, later, "CHAIR chair")],
                                  "request_id long, received_at timestamp, question string")
    postings = spark.createDataFrame([("chair", "d1"), ("chair", "d2"), ("table", "d1")], "term string, id string")
    rows = retrieval.question_coverage(asked, postings).orderBy("day").collect()
    assert [(str(r.day), r.questions, r.without_hit) for r in rows] == [("2026-01-01", 3, 2), ("2026-01-02", 1, 0)]
    assert rows[0].share_without_hit == 2 / 3
