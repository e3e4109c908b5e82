"""Entry-point jobs that run several queries in order and write every result.

Each step writes its output folder and marks it complete (``_SUCCESS``).
A failed step raises and stops the steps after it. Run again with the same
output folder, a job skips the steps already complete and merges only the
batches not yet merged, so a stopped run resumes without duplicating
outputs. Both return one row per written output with its row count.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.upsert import IncidentStore, delivery_batches, path_exists
from cadence.plans import incident_tables as IT
from cadence.plans import incidents as I
from cadence.plans import trading as TR
from cadence.session import work_path
from cadence.sources.adjacency import normalize_edges
from cadence.sources.bars import bar_rejections, type_bars
from cadence.sources.tables import read_beat_adjacency, read_incident_reports, read_trade_bars
from cadence.sources.text import write_csv


def run_key(spark: SparkSession, folder: str) -> str:
    """A name for a run over ``folder``: library version, path, and size and time of its files.

    Rerunning the same library over unchanged input finds the same output
    folder and resumes; a different version or changed input starts afresh.
    """
    from cadence import __version__

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [__version__, folder]
    for status in sorted(fs.listStatus(jvm_path), key=lambda s: s.getPath().getName()):
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    import hashlib

    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def _step(spark: SparkSession, path: str, build: Callable[[], DataFrame], writer: str = "parquet") -> DataFrame:
    """Write ``build()`` to ``path`` unless it is already complete; return it read back."""
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        df = build()
        if writer == "csv":
            write_csv(df, path, single_file=True)
        else:
            df.write.mode("overwrite").parquet(path)
    if writer == "csv":
        from cadence.sources.text import read_csv

        return read_csv(spark, path)
    return spark.read.parquet(path)


def _counts(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output string, rows bigint")


def incident_batch_run_in(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Upsert the reports, then refresh every incident report table from the stored state."""
    store = IncidentStore(spark, os.path.join(out_dir, "store"))
    published = os.path.join(out_dir, "store", "current", "_SUCCESS")
    if not path_exists(spark, published):
        IT.upsert_batches(store, delivery_batches(read_incident_reports(spark, folder)))
    outputs: dict[str, DataFrame] = {
        "current_incidents": spark.read.parquet(os.path.join(out_dir, "store", "current")),
        "quarantine": spark.read.parquet(os.path.join(out_dir, "store", "quarantine")),
    }
    # The published state holds exactly one latest row per id, so the
    # reports read it without another shuffle on id.
    state = store.latest()
    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("adjacency_load", lambda: normalize_edges(read_beat_adjacency(spark, folder))),
        ("monthly_incident_average", lambda: I.monthly_average_of(state, deduplicated=True)),
        ("block_beat_era_report", lambda: IT.block_beat_era_report_of(state, deduplicated=True)),
        ("arrest_time_patterns", lambda: I.arrest_time_patterns_of(state, deduplicated=True)),
        ("weekly_beat_lag_features", lambda: I.weekly_lag_features_of(state, deduplicated=True)),
    ]
    for name, build in steps:
        outputs[name] = _step(spark, os.path.join(out_dir, name), build)
    return _counts(spark, outputs)


def trading_batch_run_in(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Type the bars, build history features, score the naive and forest forecasts, write the report."""
    raw = read_trade_bars(spark, folder)
    outputs: dict[str, DataFrame] = {}
    outputs["bar_ingest"] = _step(spark, os.path.join(out_dir, "bar_ingest"), lambda: type_bars(raw))
    outputs["quarantine"] = _step(spark, os.path.join(out_dir, "quarantine"), lambda: bar_rejections(raw))
    bars = outputs["bar_ingest"]
    outputs["bar_history_features"] = _step(
        spark, os.path.join(out_dir, "bar_history_features"), lambda: TR.bar_history_features_of(bars)
    )
    features = outputs["bar_history_features"]
    outputs["naive_profit_mape"] = _step(
        spark, os.path.join(out_dir, "naive_profit_mape"), lambda: TR.naive_profit_mape_of(features)
    )
    folds_dir = os.path.join(out_dir, "folds")
    TR.score_folds(features, folds_dir)
    outputs["profit_walk_forward"] = _step(
        spark,
        os.path.join(out_dir, "profit_walk_forward"),
        lambda: TR.mape_report(TR.fold_metrics(spark, folds_dir)),
        writer="csv",
    )
    return _counts(spark, outputs)


def incident_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the current incident table up to date and refresh the incident reports."""
    return incident_batch_run_in(spark, folder, work_path(spark, "incident_batch_run", run_key(spark, folder)))


def trading_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Type bars, build features, run the walk-forward evaluation and write its CSV report."""
    return trading_batch_run_in(spark, folder, work_path(spark, "trading_batch_run", run_key(spark, folder)))
