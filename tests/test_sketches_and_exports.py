"""Sketch error bounds against exact counts, and export round trips."""

import json
import time

from pyspark.sql import functions as F

from support import data_dir, diff
from tenderscope import jobs
from tenderscope.functions.text import clean_text


def test_distinct_suppliers_within_bounds(spark):
    d = data_dir("sf0.01")
    approx = jobs.approx_distinct_suppliers(spark, d)
    c = jobs.contracts(spark, d).where(F.col("buyer").isNotNull())
    exact = c.groupBy("source", "buyer").agg(F.count_distinct(clean_text("supplier_id")).alias("exact"))
    rows = approx.join(exact, ["source", "buyer"]).collect()
    assert rows
    within = [r for r in rows if abs(r.n_suppliers_approx - r.exact) <= 0.05 * r.exact]
    assert len(within) >= 0.95 * len(rows)
    assert all((r.n_suppliers_approx >= 1) == (r.exact >= 1) for r in rows)


def test_value_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    q = {(r.source, r.contract_type): r for r in jobs.approx_value_quantiles(spark, d).collect()}
    nets = jobs.contracts(spark, d).where(F.col("net").isNotNull()).select("source", "contract_type", "net").collect()
    groups = {}
    for r in nets:
        groups.setdefault((r.source, r.contract_type), []).append(r.net)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = q[key]
        assert row.n == n and row.p50 <= row.p90 <= row.p99
        for v, p in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_suppliers_bounds(spark):
    d = data_dir("sf0.01")
    c = jobs.contracts(spark, d).select("source", clean_text("supplier_id").alias("sid")).where(F.col("sid").isNotNull())
    exact = {(r.source, r.sid): r["count"] for r in c.groupBy("source", "sid").count().collect()}
    totals = {r.source: r["count"] for r in c.groupBy("source").count().collect()}
    listed = {(r.source, r.supplier_id): r.n_approx for r in jobs.approx_heavy_suppliers(spark, d).collect()}
    for (source, sid), n in exact.items():
        big_n = totals[source]
        if n >= 0.01 * big_n:
            assert (source, sid) in listed
        if n < 0.009 * big_n:
            assert (source, sid) not in listed
    for key, est in listed.items():
        assert abs(est - exact[key]) <= 0.001 * totals[key[0]]


def test_csv_round_trip(spark):
    d = data_dir("odd")
    back = jobs.read_exported_csv(spark, d)
    staged = jobs.contracts(spark, d)
    assert back.schema == staged.schema or [f.name for f in back.schema] == [f.name for f in staged.schema]
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def test_report_sections_write_nulls(spark):
    d = data_dir("sf0.001")
    manifest = {r.name: r for r in jobs.export_report_sections(spark, d).collect()}
    assert {"headline", "buyer_ranking", "alerts", "price_escalation", "supplier_timeline"} <= set(manifest)
    lines = spark.read.text(manifest["headline"].path).collect()
    assert len(lines) == 1
    record = json.loads(lines[0].value)
    assert "median_hhi_b" in record and "contracts_by_year" in record


def test_run_writes_every_table_like_the_single_jobs(spark):
    d = data_dir("odd")
    manifest = {r.name: r for r in jobs.run_analysis(spark, d).collect()}
    single = ("hhi_by_buyer", "split_alerts", "alert_episodes", "label_sectors", "source_totals", "supplier_timeline",
              "cross_source_suppliers", "first_last_growth", "price_escalation", "compare_sectors", "alert_members")
    for name in single:
        expected = getattr(jobs, name)(spark, d)
        saved = spark.read.parquet(manifest[name].path)
        assert saved.columns == expected.columns
        assert manifest[name].n_rows == expected.count()
        assert not diff(saved.collect(), expected.collect()), name


def test_run_makes_alert_members_once(spark, monkeypatch):
    from tenderscope.plans import analysis
    d, write, read = data_dir("sf0.001"), analysis.write_tables, {}

    def noted(spark, tables, *args):
        read.update({name: df.inputFiles() for name, df in tables.items()})
        return write(spark, tables, *args)

    monkeypatch.setattr(analysis, "write_tables", noted)
    manifest = {r.name: r for r in jobs.run_analysis(spark, d).collect()}
    assert any("/alert_members/" in f for f in read["buyer_scorecard"])
    assert not diff(spark.read.parquet(manifest["buyer_scorecard"].path).collect(), jobs.buyer_scorecard(spark, d).collect())


def test_csv_keeps_empty_text_apart_from_null(spark):
    from tenderscope.plans.analysis import export_csv, read_csv
    # Made-up cells that CSV readers like to change.
    cells = [("",), (None,), (" a ",), ('"',), ("x\ny",), ("007",), (",",)]
    path = export_csv(spark, {"cells": spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], "i int, t string")},
                      jobs.work_dir(spark, "csv_test")).first()["path"]
    assert [(r.t,) for r in read_csv(spark, path, "i int, t string").orderBy("i").collect()] == cells


def test_few_tables_are_written_at_once(spark):
    from tenderscope.plans.analysis import write_tables

    @F.udf("array<double>")
    def span():
        begin = time.time()
        time.sleep(0.5)
        return [begin, time.time()]

    tables = {f"t{i}": spark.range(0, 1, 1, 1).select(span().alias("span")) for i in range(8)}
    manifest = write_tables(spark, tables, f"{jobs.work_dir(spark, 'parallel_test')}/{time.time_ns()}", "parquet").collect()
    assert [(r.name, r.n_rows) for r in manifest] == [(name, 1) for name in tables]
    spans = [spark.read.parquet(r.path).first().span for r in manifest]
    assert max(sum(b <= begin < e for b, e in spans) for begin, _ in spans) <= 2


def test_literal_rows_are_one_task(spark):
    from tenderscope.sources.tables import literal_rows
    rows = [("a", 1, None), (None, None, "x"), ("a", 1, None)]
    df = literal_rows(spark, rows, "name string, n bigint, note string")
    assert df.rdd.getNumPartitions() == 1
    assert df.dtypes == [("name", "string"), ("n", "bigint"), ("note", "string")]
    assert [tuple(r) for r in df.collect()] == rows
