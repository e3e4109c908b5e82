"""Error bounds of the sketch-based queries, and laws that must hold for any input layout."""

import os

from pyspark.sql import functions as F

from cadence.plans import incidents as I
from cadence.plans import quality as Q
from cadence.plans import trading as TR
from cadence.sources.incidents import incident_view
from cadence.sources.tables import read_incident_reports, read_trade_bars

from .compare import rows_of, same_rows


def test_approx_distinct_blocks_within_bounds(spark, data_dir):
    raw = read_incident_reports(spark, os.path.join(data_dir, "sf0.01"))
    est = {r.beat: r.est_blocks for r in Q.approx_distinct_blocks_of(raw).collect()}
    v = incident_view(raw, ["beat", "block"]).where(F.col("beat").isNotNull())
    exact = {r.beat: r.k for r in v.groupBy("beat").agg(F.count_distinct("block").alias("k")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[b] - exact[b]) / max(exact[b], 1) for b in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approx_top_blocks_within_bounds(spark, data_dir):
    raw = read_incident_reports(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.block_code: r.est_n for r in Q.approx_top_blocks_of(raw).collect()}
    v = incident_view(raw, ["block_code"]).where(F.col("block_code").isNotNull())
    exact = {r.block_code: r["count"] for r in v.groupBy("block_code").count().collect()}
    total = sum(exact.values())
    assert all(code in got for code, n in exact.items() if n >= 0.02 * total)
    assert all(exact[code] >= 0.01 * total for code in got)
    assert all(abs(got[code] - exact[code]) <= 0.005 * total for code in got)


def test_approx_quantiles_rank_error(spark, data_dir):
    bars = TR._bars(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.period: r for r in TR.approx_profit_quantiles_of(bars).collect()}
    values = {}
    for r in bars.where(F.col("profit").isNotNull()).select("period", "profit").collect():
        values.setdefault(r.period, []).append(r.profit)
    for period, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[period].n == n
        for q, est in ((0.5, got[period].p50), (0.9, got[period].p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw = read_incident_reports(spark, folder)
    shuffled = raw.repartition(5, F.rand(3))
    for fn in (I.top_blocks_of, I.monthly_average_of, I.beat_correlation_top_of, I.weekly_lag_features_of):
        a = rows_of(fn(raw).toPandas())
        b = rows_of(fn(shuffled).toPandas())
        assert same_rows(a, b) is None, fn.__name__
    bars = read_trade_bars(spark, folder)
    from cadence.sources.bars import type_bars

    a = rows_of(TR.period_decayed_profit_of(type_bars(bars)).toPandas())
    b = rows_of(TR.period_decayed_profit_of(type_bars(bars.repartition(3, F.rand(1)))).toPandas())
    assert same_rows(a, b) is None


def test_arrest_breakdowns_share_their_total(spark, data_dir):
    raw = read_incident_reports(spark, os.path.join(data_dir, "odd"))
    totals = {d: I.arrests_by_of(raw, d).agg(F.sum("n")).first()[0] for d in ("hour", "day_of_week", "month")}
    assert len(set(totals.values())) == 1
    matrix = I.arrest_hour_weekday_of(raw).groupBy("hour").agg(F.sum("n").alias("n"))
    assert same_rows(rows_of(matrix.toPandas()), rows_of(I.arrests_by_of(raw, "hour").toPandas())) is None
