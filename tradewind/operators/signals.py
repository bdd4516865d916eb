"""CRM signals: flatten opportunities, classify them and free text, summarise.

Classification is a narrow projection: the keyword rules are a literal array,
so matching runs inside each task with no shuffle.  Only the counts, the
global report numbering and the short top-k lists exchange data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import prefix, strip_space
from tradewind.operators.ordering import assign_ids
from tradewind.operators.rules import DEFAULT_RULES, SIGNAL_TYPES, rules_column, type_rank

STATUSES = ("open", "won", "lost")
SIGNAL_COLUMNS = ["ord", "id", "type", "keyword", "rule_rank", "source", "summary", "confidence"]
OPPORTUNITY_COLUMNS = ["ord", "id", "name", "account", "stage", "status", "estimated_value",
                       "close_date", "contacts", "notes"]
MAX_QUERY_ROWS = 100
SUMMARY_CHARS = 200


def close_date(col: Column) -> Column:
    """Date in the first 10 characters of ISO text; NULL when absent or not a date."""
    head = prefix(col, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def flatten_opportunities(raw: DataFrame, with_notes: bool = True) -> DataFrame:
    """One typed row per raw CRM record, with defaults for missing parts.

    State 0/1/2 is open/won/lost and anything else open; account and stage
    default to ``Unknown``, value to 0, name and notes to ''.
    ``with_notes=False`` gives '' notes, as the CRM service returns none.
    """
    state = F.col("statecode")
    contacts = F.transform(F.coalesce(F.col("opportunity_customer_contacts"),
                                      F.array().cast("array<struct<fullname:string>>")),
                           lambda c: F.coalesce(c["fullname"], F.lit("")))
    notes = F.coalesce(F.col("notes"), F.lit("")) if with_notes else F.lit("")
    return raw.select(
        F.col("ord").cast("long").alias("ord"),
        F.col("opportunityid").alias("id"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("parentaccountid.name"), F.lit("Unknown")).alias("account"),
        F.coalesce(F.col("stepname"), F.lit("Unknown")).alias("stage"),
        F.when(state == 1, "won").when(state == 2, "lost").otherwise("open").alias("status"),
        F.coalesce(F.col("estimatedvalue"), F.lit(0.0)).cast("double").alias("estimated_value"),
        close_date(F.col("estimatedclosedate")).alias("close_date"),
        contacts.alias("contacts"),
        notes.alias("notes"))


def _checked_status(status: str) -> str:
    wanted = status.lower()
    if wanted not in (*STATUSES, "all"):
        raise ValueError(f"status must be open, won, lost or all, not {status!r}")
    return wanted


def _numbered_top(df: DataFrame, order: list[Column], top: int) -> DataFrame:
    """First ``top`` rows in ``order`` with position 1..k (k is bounded by ``top``)."""
    picked = df.orderBy(*order).limit(top)
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         *OPPORTUNITY_COLUMNS)


def query_opportunities(opps: DataFrame, status: str = "open", accounts: Sequence[str] | None = None,
                        top: int = 50) -> DataFrame:
    """Opportunities of one status (or all) for accounts matched by exact lower-case name.

    Returns the first ``min(top, 100)`` rows in feed order (``ord``).
    """
    wanted = _checked_status(status)
    kept = opps if wanted == "all" else opps.filter(F.col("status") == wanted)
    if accounts:
        kept = kept.filter(F.lower("account").isin([a.lower() for a in accounts]))
    return _numbered_top(kept, [F.col("ord").asc()], min(top, MAX_QUERY_ROWS))


def search_opportunities(raw: DataFrame, status: str = "open", accounts: Sequence[str] | None = None,
                         top: int = 50) -> DataFrame:
    """CRM-side search: exact state code and account reference containing any text.

    Earliest close date first (NULL last), ties by id then ord; notes are ''.
    """
    wanted = _checked_status(status)
    kept = raw
    if wanted != "all":
        kept = kept.filter(F.col("statecode") == STATUSES.index(wanted))
    if accounts:
        ref = F.lower(F.col("_parentaccountid_value"))
        hit = F.lit(False)
        for a in accounts:
            hit = hit | F.coalesce(ref.contains(a.lower()), F.lit(False))
        kept = kept.filter(hit)
    flat = flatten_opportunities(kept, with_notes=False)
    return _numbered_top(flat, [F.col("close_date").asc_nulls_last(), F.col("id").asc(),
                                F.col("ord").asc()], top)


def _matches(text: Column, rules) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.filter(rules_column(rules), lambda r: lowered.contains(r["keyword"]))


def _money(value: Column) -> Column:
    """Whole-number money text with comma thousands, rounded half-even."""
    return F.format_number(value, 0)


def classify_opportunities(opps: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Exactly one signal per opportunity, from status and then the first keyword.

    won -> wins (0.95); lost with a compete keyword -> compete (0.85); lost ->
    losses (0.90); any keyword -> that keyword's type (0.70); else others
    (0.50).  "First" is the lowest rule rank, not the earliest position.
    """
    # the matching rules are computed once per row; the branches only read them
    staged = (opps.withColumn("_found", _matches(F.col("notes"), rules))
              .withColumn("_first", F.get(F.col("_found"), 0))
              .withColumn("_compete", F.get(F.filter(F.col("_found"), lambda r: r["type"] == "compete"), 0))
              .withColumn("_status", F.lower(F.col("status"))))
    first, compete, status, name = F.col("_first"), F.col("_compete"), F.col("_status"), F.col("name")
    lost_compete = (status == "lost") & compete.isNotNull()
    none = F.lit(None).cast("struct<rule_rank:int,type:string,keyword:string>")
    used = (F.when(status == "won", none).when(lost_compete, compete)
            .when(status == "lost", none).otherwise(first))
    kind = (F.when(status == "won", "wins").when(lost_compete, "compete")
            .when(status == "lost", "losses").when(first.isNotNull(), first["type"])
            .otherwise("others"))
    confidence = (F.when(status == "won", 0.95).when(lost_compete, 0.85)
                  .when(status == "lost", 0.90).when(first.isNotNull(), 0.70).otherwise(0.50))
    summary = (F.when(status == "won", F.concat(F.lit("Won: "), name, F.lit(" ($"),
                                                _money(F.col("estimated_value")), F.lit(")")))
               .when(lost_compete, F.concat(F.lit("Lost: "), name, F.lit(" — competitive loss ("),
                                            compete["keyword"], F.lit(")")))
               .when(status == "lost", F.concat(F.lit("Lost: "), name))
               .when(first.isNotNull(), F.concat(name, F.lit(": "), first["keyword"],
                                                 F.lit(" signal detected")))
               .otherwise(F.concat(F.lit("Active: "), name, F.lit(" — "), F.col("stage"),
                                   F.lit(" stage"))))
    return (staged.withColumn("_used", used)
            .select("ord", "id", kind.alias("type"),
                    F.col("_used.keyword").alias("keyword"),
                    F.coalesce(F.col("_used.rule_rank"), F.lit(0)).cast("int").alias("rule_rank"),
                    F.concat(F.lit("CRM:"), F.col("account")).alias("source"),
                    summary.alias("summary"),
                    confidence.cast("double").alias("confidence")))


def text_signals(df: DataFrame, text_col: str, keys: Sequence[str], source: Column,
                 rules=DEFAULT_RULES) -> DataFrame:
    """Keyword signals of a text column, one row per matching rule.

    A match gives confidence 0.65 and, as summary, the first '.'-separated
    piece containing the keyword (case-insensitive), stripped and cut to 200
    characters, or the keyword when no piece holds it.  A text without a
    match gives one ``others`` signal at 0.30 with its first 200 characters.
    """
    text = F.col(text_col)
    pieces = F.split(F.coalesce(text, F.lit("")), r"\.", -1)
    rows = df.select(*keys, source.alias("source"), text.alias("_text"), pieces.alias("_pieces"),
                     F.explode_outer(_matches(text, rules)).alias("_rule"))
    keyword = F.col("_rule.keyword")
    piece = F.get(F.filter(F.col("_pieces"), lambda p: F.lower(p).contains(keyword)), 0)
    matched = F.coalesce(prefix(strip_space(piece), SUMMARY_CHARS), keyword)
    hit = F.col("_rule").isNotNull()
    return rows.select(
        *keys,
        F.when(hit, F.col("_rule.type")).otherwise(F.lit("others")).alias("type"),
        keyword.alias("keyword"),
        F.coalesce(F.col("_rule.rule_rank"), F.lit(0)).cast("int").alias("rule_rank"),
        "source",
        F.when(hit, matched).otherwise(prefix(F.col("_text"), SUMMARY_CHARS)).alias("summary"),
        F.when(hit, F.lit(0.65)).otherwise(F.lit(0.30)).cast("double").alias("confidence"))


def classify_texts(texts: DataFrame, rules=DEFAULT_RULES, default_source: str = "text") -> DataFrame:
    """Signals of free-text notes (``ord``, ``text``, ``source``); one row per (ord, rule_rank)."""
    source = F.coalesce(F.col("source"), F.lit(default_source)) if "source" in texts.columns \
        else F.lit(default_source)
    out = text_signals(texts, "text", ["ord"], source, rules)
    return out.select("ord", F.lit(None).cast("string").alias("id"), *SIGNAL_COLUMNS[2:])


def signal_report(opportunity_signals: DataFrame | None, text_signals_df: DataFrame | None) -> DataFrame:
    """Opportunity signals (origin 1) then text signals (origin 2), numbered 1..n.

    Nothing is merged or removed.  The numbering is global but parallel (see
    ``assign_ids``), ordered by origin, ord and rule rank.
    """
    parts = []
    if opportunity_signals is not None:
        parts.append(opportunity_signals.select(F.lit(1).alias("origin"), *SIGNAL_COLUMNS))
    if text_signals_df is not None:
        parts.append(text_signals_df.select(F.lit(2).alias("origin"), *SIGNAL_COLUMNS))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    numbered = assign_ids(union, "origin", then_by=["ord", "rule_rank"], id_col="position")
    return numbered.select("position", F.col("origin").cast("int").alias("origin"), *SIGNAL_COLUMNS)


def signal_counts(signals: DataFrame, with_total: bool = True) -> DataFrame:
    """Signals per type in type order (types without signals absent), then the total."""
    per_type = (signals.groupBy("type").agg(F.count(F.lit(1)).alias("signals"))
                .select("type", type_rank(F.col("type")).alias("type_rank"), "signals"))
    if not with_total:
        return per_type
    total = signals.agg(F.count(F.lit(1)).alias("signals")).select(
        F.lit("total").alias("type"), F.lit(len(SIGNAL_TYPES) + 1).alias("type_rank"), "signals")
    return per_type.unionByName(total)


def deal_summary(opps: DataFrame) -> DataFrame:
    """One row: opportunities, counts per status and the open pipeline value."""
    is_open = F.col("status") == "open"
    return opps.agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        F.count_if(is_open).alias("open"),
        F.count_if(F.col("status") == "won").alias("won"),
        F.count_if(F.col("status") == "lost").alias("lost"),
        F.coalesce(F.sum(F.when(is_open, F.col("estimated_value"))), F.lit(0.0)).cast("double")
        .alias("total_pipeline_value"))


# Action tiers: signal type -> (tier, priority, action prefix).
ACTION_TIERS = {
    "escalations": (1, "high", "Address escalation: "),
    "compete": (2, "medium", "Review competitive signal: "),
    "wins": (3, "low", "Celebrate win: "),
    "losses": (3, "medium", "Post-mortem: "),
}


def top_actions(signals: DataFrame, limit: int = 10) -> DataFrame:
    """Prioritised actions from escalation, compete, win and loss signals; first ``limit``.

    Ordered by tier, then report order (origin, ord, rule rank), so a low win
    can precede a medium loss.  ``signals`` needs origin, ord, rule_rank.
    """
    def pick(i: int) -> Column:
        expr = F.when(F.lit(False), F.lit(None))
        for kind, spec in ACTION_TIERS.items():
            expr = expr.when(F.col("type") == kind, F.lit(spec[i]))
        return expr

    tiered = (signals.filter(F.col("type").isin(list(ACTION_TIERS)))
              .select(pick(0).alias("tier"), "origin", "ord", "rule_rank", "source",
                      pick(1).alias("priority"),
                      F.concat(pick(2), F.col("summary")).alias("action")))
    order = [F.col("tier"), F.col("origin"), F.col("ord"), F.col("rule_rank")]
    picked = tiered.orderBy(*order).limit(limit)
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         "priority", "action", "source")


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Place one-row results side by side through a constant equi-join key."""
    keyed = [f.withColumn("_row", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(f, "_row")
    return out.drop("_row")


def daily_digest(opps: DataFrame, date: str, now: dt.datetime, limit: int = 10,
                 rules=DEFAULT_RULES) -> DataFrame:
    """One digest row: deal totals, signal counts per type and the top actions.

    Uses every opportunity and only opportunity signals.  The embedded lists
    are bounded: at most 8 counts and ``limit`` actions.
    """
    signals = classify_opportunities(opps, rules).withColumn("origin", F.lit(1))
    counts = signal_counts(signals, with_total=False).agg(
        F.map_from_entries(F.collect_list(F.struct("type", "signals"))).alias("signal_counts"))
    actions = top_actions(signals, limit).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "priority", "action", "source"))),
                    lambda a: F.struct(a["priority"].alias("priority"), a["action"].alias("action"),
                                       a["source"].alias("source"))).alias("top_actions"))
    head = deal_summary(opps).select(F.lit(date).alias("date"),
                                     F.lit(now).cast("timestamp").alias("generated_at"), "*")
    return _one_row_join(head, counts, actions)


def digest_frame(opps: DataFrame, date: str, now: dt.datetime, limit: int = 10) -> DataFrame:
    """The digest as JSON text around its list of signals: one row with ``start`` and ``end``."""
    digest = daily_digest(opps, date, now, limit)
    total = F.aggregate(F.map_values("signal_counts"), F.lit(0).cast("long"), lambda a, n: a + n)
    summary = F.struct("total_opportunities", "open", "won", "lost", "total_pipeline_value")
    head = F.struct("date", F.lit(now.replace(tzinfo=dt.timezone.utc).isoformat()).alias("generated_at"), summary.alias("summary"))
    report = F.struct(total.alias("total_signals"), F.col("signal_counts").alias("by_type"))

    def opened(value: Column) -> Column:
        """A JSON object without its closing brace."""
        return F.regexp_replace(F.to_json(value, {"ignoreNullFields": "false"}), r"\}$", "")

    return digest.select(
        F.concat(opened(head), F.lit(', "signal_report": '), opened(report), F.lit(', "signals": [')).alias("start"),
        F.concat(F.lit(']}, "top_actions": '), F.to_json("top_actions", {"ignoreNullFields": "false"}), F.lit("}")).alias("end"))


def closing_soon(opps: DataFrame, date: str | dt.date, days: int = 30) -> DataFrame:
    """Open opportunities closing from ``date`` to ``date + days``, both inclusive."""
    start = F.lit(str(date)).cast("date")
    left = F.datediff(F.col("close_date"), start)
    return (opps.filter((F.col("status") == "open") & left.between(0, days))
            .select("ord", "id", "name", "account", "close_date", "estimated_value",
                    left.cast("int").alias("days_left")))


def competitive_landscape(report: DataFrame) -> DataFrame:
    """Compete signals per keyword, split by CRM records (origin 1) and notes (origin 2)."""
    return (report.filter(F.col("type") == "compete")
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("signals"),
                 F.count_if(F.col("origin") == 1).alias("from_crm"),
                 F.count_if(F.col("origin") == 2).alias("from_notes")))


def at_risk_opportunities(opps: DataFrame, signals: DataFrame) -> DataFrame:
    """Opportunities whose signal is an escalation (ord, id, estimated_value)."""
    risky = signals.filter(F.col("type") == "escalations").select("ord")
    return opps.join(risky, "ord", "left_semi").select("ord", "id", "estimated_value")


def deal_health(opps: DataFrame, signals: DataFrame) -> DataFrame:
    """One row: won, lost, win/loss ratio, open value and the escalated opportunities.

    ``at_risk_ids`` holds every escalated id in ord order, so its length grows
    with the data; ``at_risk_opportunities`` gives the same set as a table.
    """
    totals = deal_summary(opps).select(
        "won", "lost",
        F.when(F.col("lost") > 0, F.col("won") / F.col("lost")).cast("double").alias("win_loss_ratio"),
        F.col("total_pipeline_value").alias("open_value"))
    risky = at_risk_opportunities(opps, signals).agg(
        F.count(F.lit(1)).alias("at_risk"),
        F.coalesce(F.sum("estimated_value"), F.lit(0.0)).cast("double").alias("at_risk_value"),
        F.transform(F.array_sort(F.collect_list(F.struct("ord", "id"))), lambda s: s["id"])
        .alias("at_risk_ids"))
    return _one_row_join(totals, risky)


def account_briefings(opps: DataFrame, signals: DataFrame, date: str | dt.date) -> DataFrame:
    """One row per account: deals by status, open value, next closing date, contacts and warning signals.

    Accounts are the same if their names differ only in case.  ``next_close`` is
    the earliest close date of an open deal from ``date`` on.  ``opps`` holds one
    row per id, and ``signals`` theirs.
    """
    by_account = opps.withColumn("account", F.lower("account"))
    is_open, upcoming = F.col("status") == "open", F.col("close_date") >= F.lit(str(date)).cast("date")
    totals = by_account.join(signals.select("id", "type"), "id").groupBy("account").agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES],
        F.coalesce(F.sum(F.when(is_open, F.col("estimated_value"))), F.lit(0.0)).alias("open_value"),
        F.min(F.when(is_open & upcoming, F.col("close_date"))).alias("next_close"),
        *[F.count_if(F.col("type") == kind).alias(kind) for kind in ("escalations", "compete")])
    # names repeat a lot within an account, so they are made distinct before any account is gathered
    names = (by_account.select("account", F.explode("contacts").alias("name")).filter("name != ''").distinct()
             .groupBy("account").agg(F.array_sort(F.collect_list("name")).alias("contacts")))
    return totals.join(names, "account", "left").select(
        "account", *STATUSES, "open_value", "next_close",
        F.coalesce("contacts", F.array().cast("array<string>")).alias("contacts"), "escalations", "compete")
