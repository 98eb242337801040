"""Properties of the indicators on generated contracts, plus invariance to partitioning."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import data_dir, diff
from test_indicators import contracts
from tenderscope import jobs
from tenderscope.operators import cleaning, concentration, splitting

amounts = st.decimals(min_value=D("1.00"), max_value=D("30000.00"), places=2)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), amounts, st.integers(0, 60)),
                min_size=5, max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_hhi_bounds_and_scaling(spark, data):
    recs = [dict(supplier_id=s, gross=g * 10, net=g) for s, g, _ in data]
    res = concentration.hhi(contracts(spark, recs), ["source", "buyer"], min_rows=1, min_amount=0).collect()
    assert len(res) == 1
    r = res[0]
    assert 1 / r.n_suppliers - 1e-6 <= r.hhi <= 1 + 1e-6
    scaled = [dict(x, gross=x["gross"] * 3) for x in recs]
    again = concentration.hhi(contracts(spark, scaled), ["source", "buyer"], min_rows=1, min_amount=0).first()
    assert abs(again.hhi - r.hhi) <= 1e-6


@settings(max_examples=10, deadline=None)
@given(rows)
def test_raising_the_limit_never_adds_alerts(spark, data):
    recs = [dict(supplier_id=s, net=g, award_date=dt.date(2024, 1, 1) + dt.timedelta(days=day)) for s, g, day in data]
    c = contracts(spark, recs)
    low = {(r.supplier_id, r.window_start) for r in splitting.split_alerts(c).collect()}
    high = {(r.supplier_id, r.window_start) for r in splitting.split_alerts(c, other=D("25000")).collect()}
    assert high <= low


def test_dedupe_is_idempotent(spark):
    typed = cleaning.clean_register(jobs.register_raw(spark, data_dir("odd")))
    once = cleaning.dedupe_first(typed)
    assert not diff(cleaning.dedupe_first(once).collect(), once.collect())


def test_partitioning_changes_no_result(spark):
    c = jobs.contracts(spark, data_dir("sf0.01"))
    for op in (concentration.hhi_by_buyer, splitting.split_alerts):
        one = op(c.repartition(1)).collect()
        many = op(c.repartition(16, F.rand(7))).collect()
        assert not diff(one, many)
