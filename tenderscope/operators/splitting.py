"""Possible contract splitting: forward 30-day windows per supplier and contract type.

For every key (source, supplier, type) and every day d with a contract, the window holds the key's
contracts dated d .. d+30. An alert needs two or more contracts and a net sum strictly above the legal
limit of the type. The buyer is not part of the key.

Plan: contracts are first reduced to one row per key and day (combined map-side), so the range window
sees at most one row per calendar day however busy a supplier is. Member lists are built apart, by an
equi-join on (key, day) against each alert's 31 days, so no key is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.codes import legal_limit
from tenderscope.functions.text import clean_text
from tenderscope.operators.ranking import top_k_per_group

ALERT_KEY = ["source", "supplier_id", "contract_type"]


def alert_candidates(contracts: DataFrame) -> DataFrame:
    """Contracts that take part: keys and award date all present."""
    rows = contracts.select(
        "source", clean_text("supplier_id").alias("supplier_id"),
        clean_text("contract_type").alias("contract_type"), "award_date", "net", "ingest_seq",
        "supplier_name", "buyer", "contract_id")
    return rows.where(F.col("source").isNotNull() & F.col("supplier_id").isNotNull()
                      & F.col("contract_type").isNotNull() & F.col("award_date").isNotNull())


def split_alerts(contracts: DataFrame, days: int = C.SPLIT_WINDOW_DAYS, with_end: bool = False,
                 works=C.LIMIT_WORKS, other=C.LIMIT_OTHER) -> DataFrame:
    """One row per alert: window start, contract count, net sum, limit and excess over it."""
    daily = alert_candidates(contracts).groupBy(*ALERT_KEY, "award_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("net").alias("_net"),
        F.min_by(F.struct("supplier_name", "buyer"), "ingest_seq").alias("_first"),
    )
    forward = Window.partitionBy(*ALERT_KEY).orderBy(F.unix_date("award_date")).rangeBetween(0, days)
    windows = daily.select(
        *ALERT_KEY, F.col("award_date").alias("window_start"), "_first",
        F.sum("_n").over(forward).alias("n_contracts"),
        F.sum("_net").over(forward).cast(C.MONEY).alias("window_net"),
        F.max("award_date").over(forward).alias("window_end"),
    )
    threshold = legal_limit("contract_type", "contains", works, other)
    alerts = windows.withColumn("threshold", threshold).where(
        (F.col("n_contracts") >= 2) & (F.col("window_net") > F.col("threshold")))
    cols = ["source", "supplier_id", F.col("_first.supplier_name").alias("supplier_name"), "contract_type",
            F.col("_first.buyer").alias("buyer"), "window_start", "n_contracts", "window_net", "threshold",
            (F.col("window_net") - F.col("threshold")).cast(C.MONEY).alias("excess")]
    if with_end:
        cols.append("window_end")
    return alerts.select(*cols)


def alert_evidence(contracts: DataFrame, alerts: DataFrame, days: int = C.SPLIT_WINDOW_DAYS) -> DataFrame:
    """Member contract ids of each alert (sorted, repeats kept, null ids first) and its last member's date."""
    members = alert_candidates(contracts).select(*ALERT_KEY, F.col("award_date").alias("_day"), "contract_id")
    anchor_days = alerts.select(*ALERT_KEY, "window_start").withColumn(
        "_day", F.explode(F.sequence("window_start", F.date_add("window_start", days))))
    joined = anchor_days.join(members, [*ALERT_KEY, "_day"])
    grouped = joined.groupBy(*ALERT_KEY, "window_start").agg(
        F.max("_day").alias("window_end"),
        F.sort_array(F.collect_list(F.struct("contract_id"))).alias("_ids"),
    )
    ids = F.transform("_ids", lambda s: s["contract_id"])
    return grouped.select(*ALERT_KEY, "window_start", "window_end", F.size("_ids").cast("bigint").alias("n_members"),
                          ids.alias("contract_ids"))


def alert_members(contracts: DataFrame, alerts: DataFrame, days: int = C.SPLIT_WINDOW_DAYS) -> DataFrame:
    """One row per (alert, member contract): the evidence of each alert without building any list, so a
    supplier whose windows hold very many contracts is spread over tasks by (key, day).

    Each alert becomes one row per day of its window. The planner sizes these rows by the alerts alone, or by their
    compressed file, and would broadcast many times what it expects, so the join asks for a shuffle."""
    members = alert_candidates(contracts).select(*ALERT_KEY, F.col("award_date").alias("_day"), "contract_id",
                                                 "ingest_seq", "net")
    anchor_days = alerts.select(*ALERT_KEY, "window_start").withColumn(
        "_day", F.explode(F.sequence("window_start", F.date_add("window_start", days))))
    joined = anchor_days.hint("merge").join(members, [*ALERT_KEY, "_day"])
    return joined.select(*ALERT_KEY, "window_start", "ingest_seq", "contract_id",
                         F.col("_day").alias("award_date"), "net")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per source: alerts, distinct suppliers, the largest excess and who holds it (ties: smallest
    supplier id, then type, then start)."""
    order = F.struct(-F.col("excess"), "supplier_id", "contract_type", "window_start")
    top = F.min_by(F.struct("supplier_name", "contract_type", "buyer"), order)
    return alerts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.max("excess").alias("max_excess"),
        top.alias("_top"),
    ).select("source", "n_alerts", "n_suppliers", "max_excess",
             F.col("_top.supplier_name").alias("top_supplier_name"), F.col("_top.contract_type").alias("top_type"),
             F.substring(F.col("_top.buyer"), 1, 50).alias("top_buyer"))


def rank_alerts(alerts: DataFrame, contracts: DataFrame, k: int = 30,
                days: int = C.SPLIT_WINDOW_DAYS) -> DataFrame:
    """Top k alerts per source by excess, with evidence; money in whole euros after ranking.

    Alerts are ranked first and the k ranked alerts of each source are expanded to their window days and
    matched with member contracts directly, so the alert windows are computed once and evidence is
    gathered for the ranked alerts only. The expanded days are at most k x (days + 1) rows per source
    (the loaders set two sources), so they are broadcast and the contracts are matched where they are
    scanned, without a shuffle. Every alert has members (its count includes them), so the join is inner.
    """
    ranked = top_k_per_group(alerts, ["source"],
                             [F.desc("excess"), F.asc("supplier_id"), F.asc("contract_type"),
                              F.asc("window_start")], k)
    members = alert_candidates(contracts).select(*ALERT_KEY, F.col("award_date").alias("_day"), "contract_id")
    window_days = ranked.withColumn("_day", F.explode(F.sequence("window_start", F.date_add("window_start", days))))
    joined = window_days.join(members, [*ALERT_KEY, "_day"]).groupBy(*ranked.columns).agg(
        F.max("_day").alias("window_end"), F.sort_array(F.collect_list(F.struct("contract_id"))).alias("_ids"))
    euros = lambda c: F.bround(c, 0).cast(C.WHOLE_EUROS)
    return joined.select("source", F.col("rank").cast("int").alias("rank"), "supplier_id", "supplier_name",
                         "contract_type", "buyer", "window_start", "window_end", "n_contracts",
                         euros("window_net").alias("window_net"), euros("threshold").alias("threshold"),
                         euros("excess").alias("excess"),
                         F.transform("_ids", lambda s: s["contract_id"]).alias("contract_ids"))


def threshold_breaches(contracts: DataFrame) -> DataFrame:
    """Single contracts whose net alone is over the limit: works ('Obras' exactly) and the rest."""
    works = F.coalesce(F.col("contract_type") == F.lit(C.WORKS_TYPE), F.lit(False))
    group = F.when(works, "works").otherwise("other")
    limit = legal_limit("contract_type", "exact")
    return contracts.groupBy("source", group.alias("group")).agg(
        F.count(F.lit(1)).alias("n_contracts"), F.count_if(F.col("net") > limit).alias("n_breaches"))


def alert_episodes(contracts: DataFrame, alerts_with_end: DataFrame) -> DataFrame:
    """Chains of overlapping or touching alert windows of one key merged into episodes.

    Each contract is counted once: the key's contracts are reduced to one row per day and joined to the
    days each episode covers, so overlapping alerts never add the same contract twice.
    """
    by_start = Window.partitionBy(*ALERT_KEY).orderBy("window_start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    marked = alerts_with_end.select(*ALERT_KEY, "window_start", "window_end").withColumn(
        "_new", F.coalesce(F.col("window_start") > F.max("window_end").over(before), F.lit(True)).cast("int"))
    numbered = marked.withColumn("_episode", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = numbered.groupBy(*ALERT_KEY, "_episode").agg(
        F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("n_alerts"))
    daily = alert_candidates(contracts).groupBy(*ALERT_KEY, F.col("award_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net").alias("_net"))
    episode_days = episodes.withColumn("_day", F.explode(F.sequence("episode_start", "episode_end")))
    joined = episode_days.join(daily, [*ALERT_KEY, "_day"], "left")
    return joined.groupBy(*ALERT_KEY, "episode_start", "episode_end", "n_alerts").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_contracts"),
        F.sum("_net").cast(C.MONEY).alias("episode_net"),
    ).select(*ALERT_KEY, "episode_start", "episode_end", "n_alerts", "n_contracts", "episode_net")
