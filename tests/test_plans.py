"""Physical plans stay JVM-side, prune columns and keep windows merged."""

import os
import re

import pytest

from cadence.plans import incidents as I
from cadence.plans import quality as Q
from cadence.plans import trading as TR
from cadence.sources.tables import read_incident_reports, read_trade_bars


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_incident_reports(spark, os.path.join(data_dir, "sf0.001"))


BATCH_QUERIES = [
    I.top_blocks_of,
    I.monthly_average_of,
    I.beat_correlation_top_of,
    I.weekly_lag_features_of,
    I.arrest_time_patterns_of,
    I.top_blocks_by_year_of,
    Q.incident_quality_report_of,
    Q.approx_median_delay_of,
]


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(raw, fn):
    plan = _plan(fn(raw))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_eight_lags_in_one_window(raw):
    plan = _plan(I.weekly_lag_features_of(raw))
    lag_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert len(lag_windows) == 1
    assert lag_windows[0].count("lag(") == 8


def test_scans_read_only_needed_columns(raw):
    plan = _plan(I.top_blocks_of(raw))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(sorted(c.split(":")[0] for c in s.split(",")) == ["block", "id", "updated_on", "year"] for s in schemas)


def test_history_features_scan_bars_once(spark, data_dir):
    from cadence.sources.bars import type_bars

    bars = type_bars(read_trade_bars(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(TR.period_decayed_profit_of(bars))
    # The per-period table is materialized once; the final plan reads it, not the bar file.
    assert "trade_bars.parquet" not in plan


def test_no_cartesian_products(spark, data_dir, raw):
    from cadence.plans import trading as TR2
    from cadence.sources.bars import type_bars
    from cadence.sources.tables import read_beat_adjacency

    folder = os.path.join(data_dir, "sf0.001")
    edges = read_beat_adjacency(spark, folder)
    for df in (
        I.beat_pair_correlations_of(raw),
        I.adjacent_beat_correlation_of(raw, edges),
        I.beat_neighbor_correlation_of(raw, edges),
    ):
        assert "CartesianProduct" not in _plan(df)
    bars = type_bars(read_trade_bars(spark, folder))
    plan = _plan(TR2.walk_forward_folds_of(TR2.bar_history_features_of(bars)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
