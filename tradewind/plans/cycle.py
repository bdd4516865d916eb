"""One run of the whole data cycle: load, sync, build marts, write back results, answer questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans.grounding import ask_and_log
from tradewind.plans.logs import INSIGHTS, RESULTS, copy_backlog, whole_log, write_back_agent_results
from tradewind.plans.marts import write_marts
from tradewind.plans.order_store import OrderStore
from tradewind.plans.orders import TYPED_NAMES, write_order_tables
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_optional


def run_data_cycle(spark: SparkSession, folder: str, model_fn, model: str, now: dt.datetime,
                   state: str | None = None) -> DataFrame:
    """Run the cycle and report ``(step, table_name, rows_written)``.

    1. Load the raw order files into typed tables.
    2. Copy them and every pending insight to the analytics store.
    3. Build the marts from the store alone.
    4. Append the analytics agent's replies to the results log.
    5. Answer the accepted questions, with those results at hand, and log the answers.

    ``state`` keeps the store, the appended log rows and the marks of what was synced
    and used.  A next cycle with the same ``state`` syncs what this one logged.
    """
    state = state or new_run_dir(spark, "data-cycle")
    insights_log, results_log, stored_insights = f"{state}/{INSIGHTS}", f"{state}/{RESULTS}", f"{state}/store/{INSIGHTS}"

    loaded = [(row.table_name, row.rows_written) for row in write_order_tables(spark, folder, f"{state}/loaded").collect()]
    report = [(1, *row) for row in loaded]

    store = OrderStore(spark, f"{state}/store")
    copied = store.replace({name: spark.read.parquet(f"{state}/loaded/{name}") for name in TYPED_NAMES})
    copied[INSIGHTS] = copy_backlog(spark, whole_log(spark, folder, INSIGHTS, insights_log), stored_insights,
                                    f"{state}/insight_acks", new_run_dir(spark, "backlog"))
    report += [(2, *row) for row in copied.items()]

    insights = read_optional(spark, stored_insights)
    report += [(3, *row) for row in write_marts(store.tables(), insights, f"{state}/store/marts").items()]

    report.append((4, RESULTS, write_back_agent_results(spark, folder, now, results_log).count()))

    answers = ask_and_log(spark, folder, model_fn, model, now, log_target=insights_log, result_acks=f"{state}/result_acks",
                          results=whole_log(spark, folder, RESULTS, results_log))
    report.append((5, INSIGHTS, answers.count()))
    return spark.createDataFrame(report, "step int, table_name string, rows_written bigint")
