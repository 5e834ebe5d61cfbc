"""Quote feed ingestion: typing, rescaling and one quote per trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.functions import clean_code, is_six_digits, parse_plain_number, trim_unicode
from factorscreen.sources.run_documents import is_json

QUOTE_COLUMNS = ("as_of", "code", "name", "price", "pe", "pb", "market_cap", "fetched_at")


def _whole(x):
    return x == F.floor(x)


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Typed quote rows, one per input row.

    The feed sends most values as whole numbers in hundredths; the scale is
    guessed from the value: a whole price is divided by 100, a whole PE only
    when ``|PE| >= 200`` and a whole PB only when ``|PB| >= 20``.  PE is the
    trailing PE, else the dynamic PE.  Text that is not a plain decimal is
    missing.

    Parsing and rescaling are two projections, so each text is matched and
    parsed once rather than once per branch of the rescaling.
    """
    parsed = raw.select(
        "fetched_at",
        F.col("as_of").cast("date").alias("as_of"),
        trim_unicode("code").alias("code_text"),
        trim_unicode("name").alias("name"),
        parse_plain_number("price").alias("price_n"),
        F.coalesce(parse_plain_number("pe_ttm"), parse_plain_number("pe_dynamic")).alias("pe_n"),
        parse_plain_number("pb").alias("pb_n"),
        parse_plain_number("market_cap").alias("market_cap"),
    )
    price, pe, pb, code = F.col("price_n"), F.col("pe_n"), F.col("pb_n"), F.col("code_text")
    return parsed.select(
        "fetched_at",
        "as_of",
        F.when(F.length(code) < 6, F.lpad(code, 6, "0")).otherwise(code).alias("code"),
        "name",
        F.when(_whole(price), price / 100).otherwise(price).alias("price"),
        F.when(_whole(pe) & (F.abs(pe) >= 200), pe / 100).otherwise(pe).alias("pe"),
        F.when(_whole(pb) & (F.abs(pb) >= 20), pb / 100).otherwise(pb).alias("pb"),
        "market_cap",
    )


def quote_rejections(normalized: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each normalized row with ``reason`` set when it must be set aside:
    a day that is not a trading day, or a code that is not six digits."""
    days = F.broadcast(
        calendar.select(F.col("trade_date").alias("as_of"), F.lit(True).alias("trading_day")).distinct()
    )
    return normalized.join(days, "as_of", "left").withColumn(
        "reason",
        F.when(F.col("trading_day").isNull(), F.lit("not a trading day")).when(
            ~F.coalesce(is_six_digits("code"), F.lit(False)), F.lit("code is not six digits")
        ),
    ).drop("trading_day")


def latest_fetch(rows: DataFrame, by_stock: bool = False) -> DataFrame:
    """Keep one row per ``(as_of, code)``: the latest ``fetched_at``, ties by
    larger price (missing lowest), then larger market cap.

    Written as ``max``, so the partial aggregate runs before the shuffle:
    a stock re-fetched many times a day sends one row per task.  With
    ``by_stock`` all days of a stock come to one partition instead, which saves
    jobs that go on stock by stock a second shuffle.
    """
    best = F.max(F.struct("fetched_at", "price", "market_cap", "name", "pe", "pb")).alias("best")
    if by_stock:
        rows = rows.repartition("code")
    return rows.groupBy("code", "as_of").agg(best).select(
        "as_of",
        "code",
        "best.name",
        "best.price",
        "best.pe",
        "best.pb",
        "best.market_cap",
        "best.fetched_at",
    )


def daily_quotes(raw: DataFrame, calendar: DataFrame, by_stock: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(quote_daily, rejected)``: one clean quote per trading day and stock,
    and the rows set aside with their reason."""
    checked = quote_rejections(normalize_quotes(raw), calendar)
    kept = latest_fetch(checked.where(F.col("reason").isNull()), by_stock)
    rejected = checked.where(F.col("reason").isNotNull())
    return kept, rejected


def valuation_metrics(quotes: DataFrame) -> DataFrame:
    """Adds market cap in 100 million CNY and the valuation formula
    ``pe * (pb - 1) / pb`` (premium over book in years of earnings); missing
    when PE or PB is missing or PB is 0."""
    valuation = F.when(
        F.col("pe").isNotNull() & F.col("pb").isNotNull() & (F.col("pb") != 0),
        F.col("pe") * (F.col("pb") - 1.0) / F.col("pb"),
    )
    return quotes.withColumn("market_cap_100m", F.col("market_cap") / 1e8).withColumn(
        "valuation", valuation
    )


def flatten_quote_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of ``data.diff`` in raw JSON quote responses.

    Field codes of the feed: ``f12`` code, ``f14`` name, ``f2`` price,
    ``f20`` market cap, ``f23`` PB, ``f9`` dynamic PE, ``f115`` trailing PE.
    Every field is read as text, so the rows feed ``normalize_quotes``.  A
    response without ``data`` or ``diff`` gives no rows.
    """
    element = "f12 string, f14 string, f2 string, f20 string, f23 string, f9 string, f115 string"
    schema = f"data struct<diff: array<struct<{element}>>>"
    parsed = payloads.withColumn("payload", F.from_json("body", schema))
    keep = [c for c in payloads.columns if c != "body"]
    return parsed.select(*keep, F.inline(F.col("payload.data.diff"))).select(
        *keep,
        F.col("f12").alias("code"),
        F.col("f14").alias("name"),
        F.col("f2").alias("price"),
        F.col("f9").alias("pe_dynamic"),
        F.col("f115").alias("pe_ttm"),
        F.col("f23").alias("pb"),
        F.col("f20").alias("market_cap"),
    )


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(responses, unreadable)``: each response once, with ``readable`` telling
    whether it has a body in valid JSON, and those with another body."""
    once = payloads.dropDuplicates(["as_of", "response_id"])
    responses = once.withColumn("readable", F.coalesce(is_json(F.col("body"), allow_nan=False), F.lit(False)))
    return responses, responses.where(~F.col("readable") & F.col("body").isNotNull()).drop("readable")


def refetch_list(responses: DataFrame) -> DataFrame:
    """``as_of, code, requests, unanswered``: stocks requested on a day that none
    of its responses returned.

    ``responses``: those of :func:`split_payloads`.  ``unanswered`` counts the
    requests whose response returned no stock at all.  What each response asked
    for and returned is put side by side as counts, so one grouping decides, and
    a stock that is requested all day long is combined before the shuffle.
    """
    ids = F.filter(F.split("secids", ","), lambda x: x.contains("."))
    asked = F.array_distinct(F.transform(ids, lambda x: clean_code(F.regexp_replace(x, r"^[^.]*\.", ""))))
    body = F.from_json(F.when(F.col("readable"), F.col("body")), "data struct<diff: array<struct<f12: string>>>")
    found = F.coalesce(F.transform(body["data"]["diff"], lambda x: clean_code(x["f12"])), F.array().cast("array<string>"))
    entry = lambda code, asked, empty, found: F.struct(
        code.alias("code"), F.lit(asked).alias("asked"), empty.cast("int").alias("empty"), F.lit(found).alias("found")
    )
    sides = responses.select("as_of", asked.alias("asked"), found.alias("found")).select(
        "as_of",
        F.inline(
            F.concat(
                F.transform(F.coalesce("asked", F.array().cast("array<string>")), lambda c: entry(c, 1, F.size("found") == 0, 0)),
                F.transform("found", lambda c: entry(c, 0, F.lit(False), 1)),
            )
        ),
    )
    totals = sides.groupBy("as_of", "code").agg(*[F.sum(c).alias(c) for c in ("asked", "empty", "found")])
    return totals.where("asked > 0 AND found = 0").select(
        "as_of", "code", F.col("asked").alias("requests"), F.col("empty").alias("unanswered")
    )
