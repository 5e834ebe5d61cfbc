"""Saved run documents: parsing and restoring portfolio state.

A document is JSON in which a bare ``NaN`` stands for a missing number; one
that is otherwise not valid JSON is unreadable as a whole and is set aside.
Positions in documents are keyed by stock name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorscreen.functions import nan_to_null, parse_iso_date

# A number missing from a document, outside of other words.
BARE_NAN = r"([:\[,]\s*)NaN(?=\s*[,\]}])"

# Keys of a saved result row that hold the name and the latest price.
RESULT_NAME_KEY = "股票简称"
RESULT_PRICE_KEY = "最新价"

# Numbers are read as text, so that one bad value never costs its document.
DOCUMENT_SCHEMA = """
mode string,
snapshot_date string,
financial_as_of_date string,
financial_selection_mode string,
candidate_report_dates array<string>,
report_date string,
thresholds map<string, string>,
stage_counts map<string, string>,
portfolio map<string, map<string, struct<entry_date: string, entry_price: string>>>,
trade_history array<struct<strategy: string, name: string, entry_date: string, entry_price: string,
                           exit_date: string, exit_price: string, pnl: string>>,
results map<string, array<map<string, string>>>,
diff map<string, struct<added: array<string>, removed: array<string>>>
"""

DIFF_ITEM_SCHEMA = "name string, entry_price double, exit_price double, pnl double"


def is_json(text: Column, allow_nan: bool = True) -> Column:
    """Whether ``text`` is one JSON value, bare ``NaN`` numbers allowed or not."""
    # The parser ignores what follows a value.  Within brackets and within
    # braces it doesn't: no text can close both.
    plain = F.regexp_replace(text, BARE_NAN, "$1null") if allow_nan else text
    listed = F.try_parse_json(F.concat(F.lit("["), plain, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), plain, F.lit("}")))
    element = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    return named.isNotNull() & element(0).isNotNull() & element(1).isNull()


def number(text: str) -> Column:
    """A saved number; null when it is missing, NaN or not a number."""
    return nan_to_null(F.col(text).try_cast("double"))


def parse_documents(run_documents: DataFrame) -> DataFrame:
    """``(portfolio_id, saved_at, readable, doc)`` per distinct saved row."""
    parsed = F.from_json("doc", DOCUMENT_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return (
        run_documents.select("portfolio_id", "saved_at", "doc")
        .distinct()
        .withColumn("parsed", parsed)
        .select(
            "portfolio_id",
            "saved_at",
            F.coalesce(is_json(F.col("doc")), F.lit(False)).alias("readable"),
            F.col("parsed").alias("d"),
            "doc",
        )
    )


def readable(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("readable"))


def latest_readable(docs: DataFrame) -> DataFrame:
    """Each portfolio's newest readable document (by ``saved_at``)."""
    ok = readable(docs)
    latest = ok.groupBy("portfolio_id").agg(F.max("saved_at").alias("saved_at"))
    return ok.join(latest, ["portfolio_id", "saved_at"], "left_semi")


def state_restore(docs: DataFrame) -> DataFrame:
    """Open positions of every readable document."""
    strategies = readable(docs).select(
        "portfolio_id", "saved_at", F.explode("d.portfolio").alias("strategy", "positions")
    )
    return strategies.select(
        "portfolio_id", "saved_at", "strategy", F.explode("positions").alias("name", "entry")
    ).select(
        "portfolio_id",
        "saved_at",
        "strategy",
        "name",
        parse_iso_date("entry.entry_date").alias("entry_date"),
        number("entry.entry_price").alias("entry_price"),
    )


def state_trades_restore(docs: DataFrame) -> DataFrame:
    """Closed trades of every readable document with their 1-based place."""
    return (
        readable(docs)
        .select("portfolio_id", "saved_at", F.posexplode("d.trade_history").alias("pos", "t"))
        .select(
            "portfolio_id",
            "saved_at",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("t.strategy").alias("strategy"),
            F.col("t.name").alias("name"),
            parse_iso_date("t.entry_date").alias("entry_date"),
            number("t.entry_price").alias("entry_price"),
            parse_iso_date("t.exit_date").alias("exit_date"),
            number("t.exit_price").alias("exit_price"),
            number("t.pnl").alias("pnl"),
        )
    )


def positions_backfill(docs: DataFrame) -> DataFrame:
    """Saved positions, plus positions rebuilt from saved results for the
    strategies whose saved portfolio is absent or empty (entry date unknown,
    entry price the saved latest price: null if that is null or NaN, 0 if the
    row has none)."""
    held = state_restore(docs).withColumn("backfilled", F.lit(False))
    results = readable(docs).select(
        "portfolio_id", "saved_at", "d.portfolio", F.explode("d.results").alias("strategy", "rows")
    )
    empty = F.coalesce(F.size(F.col("portfolio")[F.col("strategy")]), F.lit(0)) <= 0
    price = F.col("row")[RESULT_PRICE_KEY]
    rebuilt = (
        results.where(empty)
        .select("portfolio_id", "saved_at", "strategy", F.explode("rows").alias("row"))
        .select(
            "portfolio_id",
            "saved_at",
            "strategy",
            F.col("row")[RESULT_NAME_KEY].alias("name"),
            F.lit(None).cast("date").alias("entry_date"),
            F.when(~F.map_contains_key("row", F.lit(RESULT_PRICE_KEY)), F.lit(0.0))
            .otherwise(nan_to_null(price.try_cast("double")))
            .alias("entry_price"),
            F.lit(True).alias("backfilled"),
        )
    )
    return held.unionByName(rebuilt)


def state_import_summary(docs: DataFrame) -> DataFrame:
    """Per saved row: readable flag, positions it yields and trades it holds."""
    positions = positions_backfill(docs).groupBy("portfolio_id", "saved_at").agg(
        F.count(F.lit(1)).alias("n_positions")
    )
    return docs.join(positions, ["portfolio_id", "saved_at"], "left").select(
        "portfolio_id",
        "saved_at",
        "readable",
        F.when(F.col("readable"), F.coalesce("n_positions", F.lit(0))).otherwise(0).cast("bigint").alias("positions"),
        F.when(F.col("readable"), F.coalesce(F.size("d.trade_history"), F.lit(0)))
        .otherwise(0)
        .cast("bigint")
        .alias("trades"),
    )


def diff_items(docs: DataFrame) -> DataFrame:
    """``(portfolio_id, saved_at, strategy, action, items)`` of each readable
    document's rebalance diff; each item is a struct or a plain name."""
    strategies = readable(docs).select(
        "portfolio_id", "saved_at", F.explode("d.diff").alias("strategy", "change")
    )
    actions = strategies.select(
        "portfolio_id",
        "saved_at",
        "strategy",
        F.explode(
            F.array(
                F.struct(F.lit("added").alias("action"), F.col("change.added").alias("items")),
                F.struct(F.lit("removed").alias("action"), F.col("change.removed").alias("items")),
            )
        ).alias("a"),
    ).select("portfolio_id", "saved_at", "strategy", "a.action", "a.items")
    return actions.where(F.coalesce(F.size("items"), F.lit(0)) > 0)
