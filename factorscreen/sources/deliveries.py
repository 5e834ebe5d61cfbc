"""Which run dates a new delivery of landed files touches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.sources.store import TableStore, new_run_id
from factorscreen.sources.tables import table_path

#: Tables that a screen reads.
SCREEN_TABLES = ("trading_days", "securities", "quote_snapshots", "income_reports", "balance_reports", "dividend_events")
FILE_COLUMNS = ("table", "path", "length", "modified")


def landed_files(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SCREEN_TABLES) -> DataFrame:
    """``table, path, length, modified`` of every file of ``tables``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reduce(
        DataFrame.union,
        [
            files.load(table_path(data_dir, name)).select(
                F.lit(name).alias("table"), "path", "length", F.col("modificationTime").alias("modified")
            )
            for name in tables
        ],
    )


def outdated_dates(store: TableStore, log: str, data_dir: str, dates: DataFrame) -> DataFrame:
    """``as_of, outdated_at``: since when what was computed for a run date before is outdated.

    The table ``log`` keeps the files seen last and the outdated dates, in one
    write, so a run that stops afterwards forgets neither.  New quote files
    touch the dates they quote.  A changed or missing file, or a new one of
    another table, can touch every date, so all of ``dates`` are outdated then;
    they are as well where no files were seen before.
    """
    spark = store.spark
    # Taken before the files are listed: later deliveries count as new next time.
    now = new_run_id()
    files = landed_files(spark, data_dir)
    changed, before = dates.select("as_of"), None
    if store.exists(log):
        seen = store.read(log)
        before = seen.where(F.col("as_of").isNotNull()).select("as_of", "outdated_at")
        known = seen.where(F.col("path").isNotNull()).select(*FILE_COLUMNS)
        new, gone = files.exceptAll(known), known.exceptAll(files)
        if gone.union(new.where(F.col("table") != "quote_snapshots")).isEmpty():
            paths = [row["path"] for row in new.select("path").collect()]
            if not paths:
                return before
            quotes = spark.read.option("basePath", table_path(data_dir, "quote_snapshots")).parquet(*paths)
            changed = quotes.select("as_of").distinct()
    outdated = changed.withColumn("outdated_at", F.lit(now))
    if before is not None:
        outdated = outdated.union(before).groupBy("as_of").agg(F.max("outdated_at").alias("outdated_at"))
    store.save(files.unionByName(outdated, allowMissingColumns=True), log)
    return store.read(log).where(F.col("as_of").isNotNull()).select("as_of", "outdated_at")
