import datetime as dt

from pyspark.sql import functions as F

from factorscreen.functions import clean_code, exchange_id, parse_iso_date, parse_plain_number, trim_unicode
from factorscreen.operators.fundamentals import annual_periods, quarter_periods
from factorscreen.sources.quotes import normalize_quotes


def test_clean_code_pads_only_short_codes(spark):
    df = spark.createDataFrame([(" 1",), ("　6000\t",), ("6000001",), ("600000",)], "code string")
    got = [r[0] for r in df.select(clean_code("code")).collect()]
    assert got == ["000001", "006000", "6000001", "600000"]


def test_trim_unicode_keeps_inner_text(spark):
    df = spark.createDataFrame([("　 华 信\t",)], "s string")
    assert df.select(trim_unicode("s")).first()[0] == "华 信"


def test_plain_number_rejects_feed_junk(spark):
    df = spark.createDataFrame([("12.5",), ("-3",), ("-",), ("NaN",), ("12d",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_plain_number("s")).collect()]
    assert got == [12.5, -3.0, None, None, None, None, None]


def test_iso_date_parsing(spark):
    df = spark.createDataFrame(
        [("2024-03-10",), ("2024-03-10 00:00:00",), ("--",), ("2024-02-30",), ("20240310",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [dt.date(2024, 3, 10), dt.date(2024, 3, 10), None, None, None, None]


def test_exchange_ids(spark):
    df = spark.createDataFrame([("600000",), ("688001",), ("602000",), ("000001",), ("12345",), ("6000001",)], "code string")
    got = [r[0] for r in df.select(exchange_id("code")).collect()]
    assert got == ["1.600000", "1.688001", "0.602000", "0.000001", "0.12345", "1.6000001"]


def test_quote_rescaling(spark):
    raw = spark.createDataFrame(
        [
            ("1234", "-", "199", "19", "100"),
            ("12.34", "-", "200", "20", "-"),
            ("10", "-", "-300", "20.5", "1"),
            ("-", "1500", "-", "-", "1"),
        ],
        "price string, pe_dynamic string, pe_ttm string, pb string, market_cap string",
    ).select(
        F.current_timestamp().alias("fetched_at"),
        F.lit("2024-01-02").cast("date").alias("as_of"),
        F.lit("600000").alias("code"),
        F.lit("x").alias("name"),
        "*",
    )
    got = [tuple(r) for r in normalize_quotes(raw).select("price", "pe", "pb", "market_cap").collect()]
    assert got == [
        (12.34, 199.0, 19.0, 100.0),
        (12.34, 2.0, 0.2, None),
        (0.1, -3.0, 20.5, 1.0),
        (None, 15.0, None, 1.0),
    ]


def test_quarter_periods(spark):
    dates = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 6, 29),)], "as_of date")
    got = {}
    for r in quarter_periods(dates).collect():
        got.setdefault(r.as_of, []).append((r.i, r.period_end))
    assert [p for _, p in sorted(got[dt.date(2024, 6, 30)])] == [
        dt.date(2024, 6, 30), dt.date(2024, 3, 31), dt.date(2023, 12, 31), dt.date(2023, 9, 30)
    ]
    assert [p for _, p in sorted(got[dt.date(2024, 6, 29)])] == [
        dt.date(2024, 3, 31), dt.date(2023, 12, 31), dt.date(2023, 9, 30), dt.date(2023, 6, 30)
    ]


def test_annual_periods(spark):
    dates = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2024, 12, 30),)], "as_of date")
    got = {}
    for r in annual_periods(dates).collect():
        got.setdefault(r.as_of, []).append((r.i, r.period_end.year))
    assert [y for _, y in sorted(got[dt.date(2024, 12, 31)])] == list(range(2024, 2016, -1))
    assert [y for _, y in sorted(got[dt.date(2024, 12, 30)])] == list(range(2023, 2015, -1))
