"""Worked cases of the three core indicators on small invented contracts, odd rows included."""

import datetime as dt
from decimal import Decimal as D

from tenderscope import config as C
from tenderscope.operators import concentration, splitting, suppliers

FIELDS = C.CONTRACT_COLUMNS


def contracts(spark, rows):
    """Rows as dicts with defaults for the canonical columns."""
    base = dict(source="A", contract_id=None, ingest_seq=None, buyer="B1", supplier_id="S1", supplier_name="N1",
                contract_type="Servicios", description=None, tender_gross=None, gross=None, net=None,
                award_date=dt.date(2024, 1, 1), year=2024, cpv="99999999", cpv_label=None, sector=None)
    out = []
    for i, r in enumerate(rows):
        row = dict(base, ingest_seq=i + 1, contract_id=f"C{i + 1:03d}")
        row.update(r)
        if "award_date" in r and r["award_date"] is not None and "year" not in r:
            row["year"] = r["award_date"].year
        out.append(tuple(row[f] for f in FIELDS))
    return spark.createDataFrame(out, C.CONTRACT_SCHEMA)


def hhi_of(spark, rows):
    res = concentration.hhi_by_buyer(contracts(spark, rows)).collect()
    return [(r.hhi, r.n_contracts, r.total, r.n_suppliers) for r in res]


def test_hhi_two_suppliers(spark):
    rows = [dict(supplier_id="a", gross=D("10000"))] * 3 + [dict(supplier_id="b", gross=D("10000"))] * 2
    assert hhi_of(spark, rows) == [(0.52, 5, D("50000.00"), 2)]


def test_hhi_null_supplier_money_counts_in_total_only(spark):
    rows = [dict(supplier_id="a", gross=D("10000"))] * 3 + [dict(supplier_id=None, gross=D("10000"))] * 2
    assert hhi_of(spark, rows) == [(0.36, 5, D("50000.00"), 1)]


def test_hhi_null_amount_counts_as_row(spark):
    rows = [dict(supplier_id="a", gross=D("15000"))] * 4 + [dict(supplier_id="b", gross=None)]
    assert hhi_of(spark, rows) == [(1.0, 5, D("60000.00"), 2)]


def test_hhi_all_null_suppliers(spark):
    rows = [dict(supplier_id=None, gross=D("10000"))] * 5
    assert hhi_of(spark, rows) == [(0.0, 5, D("50000.00"), 0)]


def test_hhi_minimums_and_null_keys(spark):
    assert hhi_of(spark, [dict(supplier_id="a", gross=D("20000"))] * 4) == []
    assert hhi_of(spark, [dict(supplier_id="a", gross=D("9999.99"))] * 5) == []
    assert hhi_of(spark, [dict(buyer=None, supplier_id="a", gross=D("10000"))] * 5) == []


def test_hhi_quarter_is_moderate(spark):
    rows = []
    for s in "abcd":
        rows += [dict(supplier_id=s, gross=D("10000"))] * 2
    df = contracts(spark, rows)
    bands = concentration.hhi_bands(concentration.hhi_by_buyer(df)).collect()
    assert [(r.band, r.n_buyers) for r in bands] == [("moderate", 1)]


def test_hhi_scale_invariant(spark):
    rows = [dict(supplier_id=s, gross=D(g)) for s, g in
            [("a", "12000"), ("b", "7000"), ("a", "30000"), ("c", "1500"), ("b", "2500")]]
    scaled = [dict(r, gross=r["gross"] * 7) for r in rows]
    assert hhi_of(spark, rows)[0][0] == hhi_of(spark, scaled)[0][0]


def d(day, month=1):
    return dt.date(2024, month, day)


def alerts_of(spark, rows):
    res = splitting.split_alerts(contracts(spark, rows)).collect()
    return sorted((r.window_start, r.n_contracts, r.excess) for r in res)


def test_split_two_within_window(spark):
    rows = [dict(net=D("8000"), award_date=d(1)), dict(net=D("8000"), award_date=d(31))]
    assert alerts_of(spark, rows) == [(d(1), 2, D("1000.00"))]


def test_split_window_is_31_days(spark):
    rows = [dict(net=D("8000"), award_date=d(1)), dict(net=D("8000"), award_date=d(1, 2))]
    assert alerts_of(spark, rows) == []


def test_split_equal_to_limit_is_no_alert(spark):
    rows = [dict(net=D("7500"), award_date=d(1)), dict(net=D("7500"), award_date=d(2))]
    assert alerts_of(spark, rows) == []


def test_split_single_contract_is_no_alert(spark):
    assert alerts_of(spark, [dict(net=D("20000"), award_date=d(1))]) == []


def test_split_same_day(spark):
    rows = [dict(net=D("6000"), award_date=d(1))] * 3
    assert alerts_of(spark, rows) == [(d(1), 3, D("3000.00"))]


def test_split_overlapping_windows_stay_separate(spark):
    rows = [dict(net=D("9000"), award_date=x) for x in (d(1), d(20), d(10, 2))]
    assert alerts_of(spark, rows) == [(d(1), 2, D("3000.00")), (d(20), 2, D("3000.00"))]


def test_split_null_net_counts_as_member(spark):
    rows = [dict(net=D("16000"), award_date=d(1)), dict(net=None, award_date=d(5))]
    assert alerts_of(spark, rows) == [(d(1), 2, D("1000.00"))]


def test_split_works_limit(spark):
    rows = [dict(contract_type="Obras", net=D("19000"), award_date=d(1)),
            dict(contract_type="Obras", net=D("19000"), award_date=d(2))]
    assert alerts_of(spark, rows) == []


def test_split_null_dates_take_no_part(spark):
    rows = [dict(net=D("9000"), award_date=None)] * 2 + [dict(net=D("9000"), award_date=d(1))]
    assert alerts_of(spark, rows) == []


def test_split_five_works_one_day(spark):
    nets = ["34377.02", "23734.75", "34286.11", "19101.81", "34440.53"]
    rows = [dict(contract_type="Obras", net=D(n), award_date=d(3, 5)) for n in nets]
    res = splitting.split_alerts(contracts(spark, rows)).collect()
    assert [(r.n_contracts, r.window_net, r.excess) for r in res] == [(5, D("145940.22"), D("105940.22"))]


def test_split_evidence_and_episode(spark):
    rows = [dict(net=D("9000"), award_date=x, contract_id=cid)
            for x, cid in ((d(1), "X3"), (d(20), None), (d(10, 2), "X1"))]
    c = contracts(spark, rows)
    alerts = splitting.split_alerts(c, with_end=True)
    ev = sorted((r.window_start, r.window_end, r.contract_ids) for r in splitting.alert_evidence(c, alerts).collect())
    assert ev == [(d(1), d(20), [None, "X3"]), (d(20), d(10, 2), [None, "X1"])]
    ep = splitting.alert_episodes(c, alerts).collect()
    assert [(r.episode_start, r.episode_end, r.n_alerts, r.n_contracts, r.episode_net) for r in ep] == [
        (d(1), d(10, 2), 2, 3, D("27000.00"))]


def escalation_of(spark, rows):
    stats = suppliers.supplier_year_stats(contracts(spark, rows))
    return sorted((r.base_year, r.year, r.change_pct) for r in suppliers.price_escalation(stats).collect())


def y(year):
    return dt.date(year, 6, 1)


def test_escalation_exactly_twenty_percent_is_no_row(spark):
    assert escalation_of(spark, [dict(net=D("5000"), award_date=y(2023)), dict(net=D("6000"), award_date=y(2024))]) == []


def test_escalation_skips_absent_year(spark):
    rows = [dict(net=D("5000"), award_date=y(2023)), dict(net=D("7000"), award_date=y(2025))]
    assert escalation_of(spark, rows) == [(2023, 2025, 40.0)]


def test_escalation_floor(spark):
    assert escalation_of(spark, [dict(net=D("4999"), award_date=y(2023)), dict(net=D("9000"), award_date=y(2024))]) == []


def test_escalation_null_net_lowers_mean(spark):
    rows = [dict(net=D("10000"), award_date=y(2023)), dict(net=None, award_date=y(2023)),
            dict(net=D("8000"), award_date=y(2024))]
    assert escalation_of(spark, rows) == [(2023, 2024, 60.0)]


def test_escalation_low_middle_year_is_not_skipped(spark):
    rows = [dict(net=D("6000"), award_date=y(2023)), dict(net=D("1000"), award_date=y(2024)),
            dict(net=D("9000"), award_date=y(2025))]
    assert escalation_of(spark, rows) == []


def test_escalation_respelled_name_is_another_series(spark):
    rows = [dict(net=D("5000"), award_date=y(2023)), dict(net=D("9000"), award_date=y(2024), supplier_name="N1 SL")]
    assert escalation_of(spark, rows) == []


def test_growth_and_profile(spark):
    rows = [dict(buyer="Alcaldía Centro", gross=D("127655"), award_date=dt.date(2023, 3, 22)),
            dict(buyer="ALCALDÍA Centro", gross=D("134038"), award_date=dt.date(2024, 3, 6)),
            dict(buyer="alcaldía centro", gross=D("224516"), award_date=dt.date(2025, 3, 24)),
            dict(buyer="Otra", gross=D("41442"), award_date=dt.date(2024, 9, 26))]
    prof = suppliers.supplier_profile(contracts(spark, rows)).collect()
    assert len(prof) == 1
    p = prof[0]
    assert (p.n_contracts, p.total, p.growth_pct, p.n_buyers) == (4, D("527651.00"), 75.9, 4)
    assert p.buyers == ["Alcaldía Centro", "ALCALDÍA Centro", "Otra", "alcaldía centro"]
    assert p.years == [2023, 2024, 2025]
