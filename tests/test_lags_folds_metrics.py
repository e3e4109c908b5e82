import datetime as dt
from cadence.plans.trading import mape_report, trade_sequence_gaps_of


def test_mape_report_summary_rows(spark):
    m = spark.createDataFrame(
        [(dt.date(2008, 7, 1), 10.0), (dt.date(2009, 1, 1), 20.0), (dt.date(2009, 7, 1), 60.0), (dt.date(2010, 1, 1), None)],
        "fold_start date, mape double",
    )
    got = [(r.label, r.mape) for r in mape_report(m).collect()]
    assert got == [
        ("2008-07-01", 10.0), ("2009-01-01", 20.0), ("2009-07-01", 60.0), ("2010-01-01", None),
        ("max", 60.0), ("min", 10.0), ("mean", 30.0),
    ]


def test_sequence_gaps_across_chunks(spark):
    present = {"a": [2, 3, 7, 8, 12], "b": [1, 2, 3], "c": [5]}
    rows = [(t, b) for t, bs in present.items() for b in bs] + [("a", 3)]
    df = spark.createDataFrame(rows, "trade_id string, bar_num int")
    got = [(r.trade_id, r.missing_bar) for r in trade_sequence_gaps_of(df, chunk=3).collect()]
    want = [(t, b) for t, bs in sorted(present.items()) for b in range(1, max(bs) + 1) if b not in bs]
    assert got == want
