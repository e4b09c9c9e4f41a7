"""Gates, certificates, checksum, scorecard and diagnosis on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricseal.operators import certification as c

D = dt.date
AS_OF = D(2026, 3, 31)
REG = "metric string, owner string, grain string, kind string, definition_file string"


def _registry(spark, rows):
    return spark.createDataFrame(rows, REG)


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "metric string")


def test_governance_pass_and_fail(spark):
    reg = _registry(spark, [("net_mrr", "o", "month", "revenue", "f"), ("dau", "o", "day", "count", "f")])
    ok = c.governance_gate(reg, _names(spark, ["dau", "net_mrr"])).collect()[0]
    assert ok.status == "PASS" and ok.name == "governed"
    reg2 = _registry(spark, [("dau", "o", "day", "count", "f"), ("zeta", "o", "day", "count", "f")])
    bad = c.governance_gate(reg2, _names(spark, ["dau", "rogue_metric", "alpha"])).collect()[0]
    assert bad.status == "FAIL"
    assert "alpha, rogue_metric" in bad.detail and "zeta" in bad.detail


def _freshness(spark, rows):
    return spark.createDataFrame(
        rows, "source_name string, max_event_date date, row_count bigint, lag_days int, is_fresh boolean"
    )


def test_freshness_lags_and_missing_rows(spark):
    reg = _registry(spark, [("d", "o", "day", "count", "f"), ("m", "o", "month", "revenue", "f"), ("w", "o", "week", "count", "f")])
    for usage_lag, rev_lag, expect in [(0, 30, ("PASS", "PASS")), (2, 31, ("PASS", "PASS")), (3, 32, ("FAIL", "FAIL"))]:
        stats = spark.createDataFrame(
            [("fct_usage_daily", AS_OF - dt.timedelta(days=usage_lag), 5), ("fct_subscription_revenue", AS_OF - dt.timedelta(days=rev_lag), 5)],
            "source_name string, max_event_date date, row_count bigint",
        )
        fr = c.source_freshness(stats, AS_OF, 2)
        got = {r.metric: r.status for r in c.freshness_gate(reg, fr, 31).collect()}
        assert (got["d"], got["m"]) == expect
        assert got["w"] == got["m"]
    only_usage = _freshness(spark, [("fct_usage_daily", AS_OF, 1, None, None)])
    got = {r.metric: r.status for r in c.freshness_gate(reg, only_usage, 31).collect()}
    assert got == {"d": "FAIL", "m": "SKIP", "w": "SKIP"}


def test_future_date_is_fresh_and_empty_fact_is_null(spark):
    stats = spark.createDataFrame(
        [("fct_usage_daily", D(2026, 4, 3), 5), ("fct_subscription_revenue", None, 0)],
        "source_name string, max_event_date date, row_count bigint",
    )
    rows = {r.source_name: r for r in c.source_freshness(stats, AS_OF, 2).collect()}
    assert rows["fct_usage_daily"].lag_days == -3 and rows["fct_usage_daily"].is_fresh is True
    assert rows["fct_subscription_revenue"].lag_days is None and rows["fct_subscription_revenue"].is_fresh is None
    assert c.check_freshness(c.source_freshness(stats, AS_OF, 2)).count() == 0


def _variance(spark, rows):
    gov = spark.createDataFrame([(m, s) for m, s, _ in rows], "metric string, semantic_value double")
    gold = spark.createDataFrame([(m, r) for m, _, r in rows], "metric string, reference_value double")
    reg = _registry(spark, [(m, "o", "month", k, "f") for m, k in [(r[0], "count" if r[0].startswith("c") else "revenue") for r in rows]])
    return reg, c.metric_variance(reg, gov, gold)


def test_variance_and_reconciliation(spark):
    cases = [
        ("c_equal", 100.0, 100.0, "PASS"),
        ("c_off", 101.0, 100.0, "FAIL"),
        ("r_close", 1000.00001, 1000.0, "PASS"),
        ("r_far", 1100.0, 1000.0, "FAIL"),
        ("r_null", None, 1000.0, "SKIP"),
        ("r_zero", 0.00005, 0.0, "PASS"),
        ("r_nan", float("nan"), float("nan"), "FAIL"),
        ("r_inside", 1000.09, 1000.0, "PASS"),
    ]
    reg, var = _variance(spark, [(m, s, r) for m, s, r, _ in cases])
    status = {r.metric: r.status for r in c.reconciliation_gate(reg, var, 1e-4).collect()}
    assert status == {m: e for m, _, _, e in cases}
    vp = {r.metric: r.variance_pct for r in var.collect()}
    assert vp["r_far"] == pytest.approx(10.0) and vp["r_zero"] is None and vp["r_null"] is None


def _certs(spark, recon_status="PASS", detail="ok"):
    reg = _registry(spark, [("net_mrr", "finance", "month", "revenue", "revenue_metrics.yml")])
    gov = spark.createDataFrame([("governed", "PASS", "same")], "name string, status string, detail string")
    fresh = spark.createDataFrame([("net_mrr", "fresh", "PASS", "lag 30")], "metric string, name string, status string, detail string")
    recon = spark.createDataFrame([("net_mrr", "reconciled", recon_status, detail)], "metric string, name string, status string, detail string")
    var = spark.createDataFrame([("net_mrr", 1000.0, 1000.0, 0.0)], "metric string, semantic_value double, reference_value double, variance_pct double")
    return c.with_certified(c.with_checksum(c.certificates(reg, gov, fresh, recon, var, AS_OF)))


def test_certificate_certified_and_checksum(spark):
    cert = _certs(spark).collect()[0]
    assert cert.certified and [gt.name for gt in cert.gates] == ["governed", "fresh", "reconciled"]
    assert cert.as_of == "2026-03-31" and len(cert.checksum) == 64
    assert all(ch in "0123456789abcdef" for ch in cert.checksum)
    again = _certs(spark).repartition(5).collect()[0]
    assert again.checksum == cert.checksum
    changed = _certs(spark, detail="ok!").collect()[0]
    assert changed.checksum != cert.checksum
    failed = _certs(spark, recon_status="SKIP").collect()[0]
    assert not failed.certified


def test_scorecard_text(spark):
    certs = _certs(spark).unionByName(
        _certs(spark, recon_status="FAIL").withColumn("metric", F.lit("aaa")).withColumn("variance_pct", F.lit(-0.00001))
    )
    rows = c.scorecard(certs).collect()
    assert [r.metric for r in rows] == ["aaa", "net_mrr"]
    assert rows[0].status == "FAILED" and rows[0].variance == "-0.0000%"
    assert rows[1].status == "CERTIFIED" and rows[1].variance == "+0.0000%"
    assert len(rows[1].checksum_prefix) == 12
    assert all((r.certified_count, r.total_count) == (1, 2) for r in rows)
    assert [r.metric for r in c.uncertified_metrics(certs).collect()] == ["aaa"]


def test_explain_rules(spark):
    certs = spark.createDataFrame(
        [("net_mrr", 11000.0, 10000.0), ("wau", 300.0, 100.0), ("mau", 103.0, 100.0), ("dau", None, 5.0), ("x", 5.0, 0.0)],
        "metric string, semantic_value double, reference_value double",
    )
    refunds = spark.createDataFrame([(1000.0,)], "refund_total double")
    got = {r.metric: (r.cause, r.confidence) for r in c.explain_variance(certs, refunds).collect()}
    assert got["net_mrr"] == ("refunds_not_subtracted", "high")
    assert got["wau"] == ("wrong_grain_or_missing_distinct", "medium")
    assert got["mau"] == ("unclassified", "low")
    assert got["dau"] == ("unclassified", "low")
    assert got["x"] == ("unclassified", "low")


def test_parity_by_period_shows_cancelling_errors(spark):
    reg = _registry(spark, [("net_mrr", "o", "month", "revenue", "f")])
    gov = spark.createDataFrame(
        [("net_mrr", D(2026, 1, 1), 110.0), ("net_mrr", D(2026, 2, 1), 90.0), ("other", D(2026, 1, 1), 1.0)],
        "metric string, metric_time date, value double",
    )
    gold = spark.createDataFrame(
        [("net_mrr", D(2026, 1, 1), 100.0), ("net_mrr", D(2026, 2, 1), 100.0), ("net_mrr", D(2026, 3, 1), 5.0)],
        "metric string, grain_date date, reference_value double",
    )
    got = {r.grain_date: r.status for r in c.metric_parity_by_period(reg, gov, gold, 1e-4).collect()}
    assert got == {D(2026, 1, 1): "FAIL", D(2026, 2, 1): "FAIL", D(2026, 3, 1): "SKIP"}


def test_period_gate_catches_cancelling_errors(spark):
    reg = _registry(spark, [("net_mrr", "o", "month", "revenue", "f"), ("dau", "o", "day", "count", "f"), ("none", "o", "day", "count", "f")])
    parity = spark.createDataFrame(
        [
            ("net_mrr", D(2026, 1, 1), 110.0, 100.0, 10.0, "FAIL"),
            ("net_mrr", D(2026, 2, 1), 90.0, 100.0, -10.0, "FAIL"),
            ("dau", D(2026, 1, 1), 5.0, 5.0, 0.0, "PASS"),
            ("dau", D(2026, 1, 2), None, None, None, "SKIP"),
        ],
        "metric string, grain_date date, semantic_value double, reference_value double, variance_pct double, status string",
    )
    got = {r.metric: r.status for r in c.period_reconciliation_gate(reg, parity).collect()}
    assert got == {"net_mrr": "FAIL", "dau": "PASS", "none": "SKIP"}


def test_empty_fact_null_lag_fails_both_gates(spark):
    reg = _registry(spark, [("d", "o", "day", "count", "f"), ("m", "o", "month", "revenue", "f")])
    fr = _freshness(
        spark,
        [("fct_usage_daily", None, 0, None, None), ("fct_subscription_revenue", None, 0, None, None)],
    )
    got = {r.metric: r.status for r in c.freshness_gate(reg, fr, 31).collect()}
    assert got == {"d": "FAIL", "m": "FAIL"}


def test_freshness_source_override(spark):
    reg = _registry(spark, [("w", "o", "week", "count", "f"), ("d", "o", "day", "count", "f")])
    fr = _freshness(
        spark,
        [("fct_usage_daily", AS_OF, 5, 5, False), ("fct_subscription_revenue", AS_OF, 5, 3, True)],
    )
    default = {r.metric: r.status for r in c.freshness_gate(reg, fr, 31).collect()}
    assert default == {"w": "PASS", "d": "FAIL"}
    moved = {r.metric: (r.status, r.detail) for r in c.freshness_gate(reg, fr, 31, {"w": "fct_usage_daily"}).collect()}
    assert moved["w"][0] == "FAIL" and moved["w"][1].startswith("fct_usage_daily")


def test_owner_alerts_group_metrics(spark):
    rows = spark.createDataFrame([("wau", "growth"), ("mau", "growth"), ("net_mrr", "finance")], "metric string, owner string")
    got = {r.owner: r.metrics for r in c.owner_alerts(rows).collect()}
    assert got == {"growth": ["mau", "wau"], "finance": ["net_mrr"]}
