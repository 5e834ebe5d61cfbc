"""Arrow batches of texts for the operators that score or hash them in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts handed to one call of a scoring function hold about this many bytes;
#: a longer text comes alone.
BLOCK_BYTES = 4 << 20

ROW = "__row"


def blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` with the UTF-8 texts of ``column`` (null: empty)."""
    texts = batch.column(column)
    start = size = 0
    for i in range(batch.num_rows):
        n = len(texts[i].as_buffer() or b"") if texts[i].is_valid else 0
        if i > start and size + n > BLOCK_BYTES:
            yield batch.slice(start, i - start), _utf8(texts.slice(start, i - start))
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start), _utf8(texts.slice(start))


def _utf8(texts: pa.Array) -> list[bytes]:
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def map_texts(
    docs: DataFrame,
    keys: list[str],
    text_col: str,
    schema: str,
    make: Callable[[], Callable[[list[bytes]], dict[str, list]]],
) -> DataFrame:
    """One row per document: its ``keys`` and what the scoring function returns.

    ``make`` runs once per task and returns a function from UTF-8 texts to
    columns of equally many values; ``schema`` names and types these columns.
    A column ROW among them gives the text that each value belongs to, if a
    text can have any number of values.
    Only the keys and the text leave the JVM.
    """
    chosen = docs.select(*keys, F.col(text_col).cast("string").alias("__text"))
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    width = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for part, texts in blocks(batch, width):
                found = score(texts)
                if (rows := found.pop(ROW, None)) is not None:
                    part = part.take(pa.array(rows, pa.int64()))
                columns = [part.column(i) for i in range(width)] + [
                    v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*keys, *found])

    return chosen.mapInArrow(run, f"{key_schema}, {schema}" if key_schema else schema)
