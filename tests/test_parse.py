import datetime as dt

from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.functions import parse as P


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_report_time_clock_and_bad_values(spark):
    got = _one(
        spark,
        [
            "01/05/2016 12:00:00 AM",
            "01/05/2016 12:00:00 PM",
            "03/09/2017 07:05:00 PM",
            "02/30/2011 01:00:00 PM",
            "13/01/2011 01:00:00 PM",
            "2016-03-09T19:05:00",
            "N/A",
            "",
            None,
            "01/05/2016 00:10:00 AM",
        ],
        P.report_time,
    )
    assert got[:3] == [
        dt.datetime(2016, 1, 5, 0, 0),
        dt.datetime(2016, 1, 5, 12, 0),
        dt.datetime(2017, 3, 9, 19, 5),
    ]
    assert got[3:] == [None] * 7


def test_report_time_ignores_session_zone(spark):
    # 02:30 on this day does not exist in America/Chicago; a wall-clock parse keeps it.
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = _one(spark, ["03/13/2016 02:30:00 AM"], P.report_time)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [dt.datetime(2016, 3, 13, 2, 30)]


def test_bar_time_and_decimal_text(spark):
    assert _one(spark, ["2012-02-30 10:00:00", "2012-02-28 10:00:00", "", None], P.bar_time) == [
        None,
        dt.datetime(2012, 2, 28, 10, 0),
        None,
        None,
    ]
    assert _one(spark, ["-12.5", "0", "x", "", "n/a", "#VALUE!", None, " 3 "], P.decimal_text) == [
        -12.5, 0.0, None, None, None, None, None, 3.0,
    ]


def test_violent_class_rules(spark):
    got = _one(spark, ["0110", "0486", "1010", "1020", None, "041A", "1025"], P.violent_class)
    assert got == ["HOMICIDE", "BATTERY", "ARSON", "NON-VIOLENT", "NON-VIOLENT", "BATTERY", "ARSON"]


def test_beat_padding_and_block_code(spark):
    assert _one(spark, ["553", "0553", None], P.pad_beat) == ["0553", "0553", None]
    assert _one(spark, ["012XX W NAME ST", "0000X S X, REAR", None], P.block_code) == ["012XX", "0000X", None]
    assert _one(spark, ["553", "12345", "A12", None], P.valid_beat) == [True, False, False, False]


def test_week_start_around_new_year(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 12, 31, 10),), (dt.datetime(2016, 1, 1, 3),)], "t timestamp_ntz")
    rows = df.select(cal.week_start("t").alias("w"), cal.iso_week(cal.week_start("t")).alias("k")).collect()
    assert {(r.w, r.k) for r in rows} == {(dt.date(2015, 12, 28), 53)}
