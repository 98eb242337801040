"""Physical plans: no cross joins, no Python in the hot path, no single-task window over contracts,
and partition pruning on the staged table."""

import json
from decimal import Decimal as D

import pytest

from support import data_dir
from test_indicators import contracts, d
from tenderscope import jobs

CHECKED = ["hhi_by_buyer", "hhi_by_sector", "compare_sectors", "rank_buyers", "top_suppliers_by_buyer",
           "split_alerts", "alert_evidence", "rank_alerts", "alert_episodes", "price_escalation",
           "supplier_profile", "supplier_buyer_rollup", "supplier_timeline", "cross_source_suppliers",
           "headline_stats", "build_contracts", "load_audit"]

# Windows that span a handful of rows (one per source or per division) may run in one task.
SMALL_WINDOWS = {"compare_sectors", "rank_sectors", "concentration_summary"}


# Two made-up contracts of one supplier that together exceed the legal limit.
SPLIT = [dict(award_date=d(1), net=D("9000"), gross=D("10000")), dict(award_date=d(9), net=D("9000"), gross=D("10000"))]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith(".Window") and not n.get("partitionSpec"))


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in SMALL_WINDOWS:
        assert unpartitioned_windows(df) == 0


def test_window_check_sees_small_windows(spark):
    assert unpartitioned_windows(jobs.rank_sectors(spark, data_dir("sf0.001"))) == 1


def test_source_filter_prunes_partitions(spark):
    plan = plan_of(jobs.classification_coverage(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(source" in plan


def test_register_load_scans_only_needed_cells(spark):
    plan = plan_of(jobs.build_contracts(spark, data_dir("sf0.001")))
    assert "organo_contratacion" in plan
    assert not any(cell in plan for cell in ("invitados", "plazo", "pyme", "organismo_promotor", "fecha_inscripcion"))


def test_top_k_limits_before_shuffle(spark):
    plan = plan_of(jobs.rank_buyers(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_alert_days_are_not_broadcast(spark, scratch):
    from tenderscope.operators import splitting
    rows = contracts(spark, SPLIT)
    splitting.split_alerts(rows).write.parquet(f"{scratch}/alerts")
    members = splitting.alert_members(rows, spark.read.parquet(f"{scratch}/alerts"))
    assert members.count() == 2
    assert "SortMergeJoin" in plan_of(members) and "Broadcast" not in plan_of(members)


def test_input_fingerprint_follows_the_files(spark):
    import tempfile
    from tenderscope.sources.tables import input_fingerprint, read_table, table_path
    root = tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp")
    for name in ("batches", "rules"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(table_path(root, name))
    first = input_fingerprint(spark, root, ("batches", "rules"))
    assert input_fingerprint(spark, root, ("batches", "rules")) == first
    assert input_fingerprint(spark, root, ("batches",)) != first
    read_table(spark, root, "batches").limit(1).write.mode("append").parquet(table_path(root, "batches"))
    assert input_fingerprint(spark, root, ("batches", "rules")) != first
