"""Names for the rows of a table, the same each time that it is read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without(docs: DataFrame, dropped: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names; all columns stay as they are.

    ``dropped`` gets ``docs`` with a column that names each row, and that
    column's name; it returns one column of names.  A row is named by its file
    and its place there, so the names don't depend on how the files are split
    among tasks, which changes when executors are lost.  ``docs`` must
    therefore be a Parquet table as read.
    """
    name = "row_name"
    while name in map(str.lower, docs.columns):
        name += "_"
    place = docs.metadataColumn("_metadata")
    named = docs.withColumn(name, F.concat_ws("#", place["file_path"], place["row_index"]))
    names = dropped(named, name).toDF(name)
    return named.join(names, name, "left_anti").select(*[named[f"`{c.replace('`', '``')}`"] for c in docs.columns])
