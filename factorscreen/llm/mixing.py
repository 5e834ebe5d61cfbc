"""Mixing of sources to target weights.

Budgets run down a tree, such as domain, language, source.  A branch that
can't use its share passes the rest to its siblings; only what all of them
can't use goes to the siblings of their parent.  Each leaf then takes a prefix
of its documents in a seeded order, and repeats them in a new order when its
budget is larger than what it holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a leaf whose order is looked at together.
BUCKET_ROWS = 10_000
LONG_FORM_BYTES = 16_384

#: The rest is for other languages and for documents without one.
LANGUAGES = {"en": 0.475, "de": 0.19, "fr": 0.19, "es": 0.095}
#: Shares of long and short documents, and of languages within each.  The
#: sources of a language have no shares of their own, so each gets the same.
TARGETS = {("short",): 0.6, ("long",): 0.4} | {(form, lang): share for form in ("short", "long") for lang, share in LANGUAGES.items()}


def allot(supply: Mapping[tuple, float], weights: Mapping[tuple, float], total: float) -> dict[tuple, float]:
    """Budget of each leaf of a tree.

    ``supply`` is the most that each leaf (a path of equal length) can give,
    ``weights`` the share of any node among its siblings.  Nodes without a
    weight get equal parts of what is left of 1, or, if all their siblings
    have weights that fill it, get nothing until those are used up.
    """
    budgets: dict[tuple, float] = {}

    def divide(node: tuple, leaves: dict[tuple, float], amount: float) -> None:
        if len(leaves) == 1 and node in leaves:
            budgets[node] = amount
            return
        branches: dict[tuple, dict] = {}
        for path, most in leaves.items():
            branches.setdefault(path[: len(node) + 1], {})[path] = most
        room = {b: sum(x.values()) for b, x in branches.items()}
        given = {b: weights[b] for b in branches if b in weights}
        rest = max(0.0, 1 - sum(given.values()))
        share = {b: given.get(b, rest / max(1, len(branches) - len(given))) for b in branches}
        got, left = dict.fromkeys(branches, 0.0), min(amount, sum(room.values()))
        while left > 1e-6 * max(amount, 1):
            takers = [b for b in branches if room[b] - got[b] > 1e-9 * room[b]]
            if not takers:
                break
            scale = sum(share[b] for b in takers)
            part = {b: share[b] / scale if scale else (room[b] - got[b]) / sum(room[x] - got[x] for x in takers) for b in takers}
            for b in takers:
                got[b] = min(room[b], got[b] + left * part[b])
            left = min(amount, sum(room.values())) - sum(got.values())
        for b, x in branches.items():
            divide(b, x, got[b])

    divide((), dict(supply), total)
    return budgets


def _place(epoch: Column, id_col: str, seed: int) -> Column:
    """Where a document stands in an epoch's order, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(id_col)), 11) / F.lit(float(1 << 53))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    tokens: Column,
    id_col: str = "doc_id",
    total: float | None = None,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``docs`` mixed to ``weights``, with columns for the ``levels``, ``n_tokens`` and ``epoch``.

    ``levels`` names the tree's levels from the top and says where a document
    belongs (null counts as an empty name); ``weights`` are as in
    :func:`allot`.  ``tokens`` is a document's size, read several times;
    ``total`` is the number of tokens wanted, by default as many as ``docs``
    holds.  No document comes more than ``max_epochs`` times.  Documents
    of equal place, such as repeated rows, come or go together; a leaf stays
    below its budget by less than one such group.

    Only totals of leaves reach the driver; each document is then chosen by
    comparing its place with its leaf's limit, so no text is shuffled.
    """
    names = list(levels)
    placed = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()} | {"n_tokens": tokens.cast("long")})
    held = placed.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")).collect()
    supply = {tuple(row[n] for n in names): row["tokens"] for row in held}
    budgets = allot({k: v * max_epochs for k, v in supply.items()}, weights, sum(supply.values()) if total is None else total)
    rows = [
        (*leaf, int(budgets[leaf] // max(1, supply[leaf])), float(budgets[leaf] % max(1, supply[leaf])), -(-row["rows"] // BUCKET_ROWS))
        for row in held
        for leaf in [tuple(row[n] for n in names)]
    ]
    spark = docs.sparkSession
    schema = ", ".join(f"`{n}` string" for n in names)
    leaves = spark.createDataFrame(rows, f"{schema}, whole int, rest double, buckets int")

    # The place up to which a leaf's last epoch goes: first the bucket in
    # which the budget ends, then the document in it.
    at = placed.select(*names, "n_tokens", id_col).join(F.broadcast(leaves), names)
    at = at.withColumn("place", _place(F.col("whole"), id_col, seed)).withColumn("bucket", F.floor(F.col("place") * F.col("buckets")))
    at = at.select(*names, "rest", "bucket", "place", "n_tokens")
    sums = at.groupBy(*names, "rest", "bucket").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bucket")) - F.col("tokens")
    ends = (
        sums.withColumn("before", before)
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .select(*names, "bucket", "before")
    )
    upto = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("place"))
    limits = (
        at.join(F.broadcast(ends), [*names, "bucket"])
        .withColumn("upto", F.col("before") + upto)
        .groupBy(*names)
        .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("place"))).alias("limit"))
        .collect()
    )
    limit = {tuple(row[n] for n in names): row["limit"] for row in limits}
    upto_place = [(*row[: len(names) + 1], limit.get(row[: len(names)], 0.0)) for row in rows]
    chosen = spark.createDataFrame(upto_place, f"{schema}, __whole int, __limit double")
    last = F.when(_place(F.col("__whole"), id_col, seed) < F.col("__limit"), F.col("__whole")).otherwise(F.col("__whole") - 1)
    return (
        placed.join(F.broadcast(chosen), names)
        .withColumn("__last", last)
        .where("__last >= 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__last"))))
        .drop("__whole", "__limit", "__last")
    )


def document_levels(text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> dict[str, Column]:
    """Tree of a documents table: long or short form, language, source."""
    form = F.when(F.octet_length(text_col) >= LONG_FORM_BYTES, "long").otherwise("short")
    return {"domain": form, "lang": F.col(lang_col), "source": F.col(source_col)}
