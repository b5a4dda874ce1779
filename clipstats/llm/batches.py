"""Running a function over the texts of a table in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text bytes handed to a function at once; a longer single text comes alone.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, prepare: Callable[[], Callable[[dict], dict]], schema: str,
              text: str = "text", limit: int = SLICE_BYTES, carried: tuple[str, ...] = ()) -> DataFrame:
    """Apply a function to slices of ``df`` and return the columns it makes.

    ``prepare`` runs once per task and returns the function, so models and
    automata are set up once.  The function gets a dict of column lists and
    returns a dict of columns (lists, numpy or Arrow arrays) named as in
    ``schema``; it may return more or fewer rows than it got.  The ``carried``
    columns follow unchanged, without passing through the function, which must
    then return one row for each.
    """
    made_schema = StructType.fromDDL(schema)
    full_schema = StructType([*made_schema.fields, *(df.schema[name] for name in carried)])
    arrow_schema = to_arrow_schema(full_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for batch in batches:
            for part in slices(batch, text, limit):
                made = apply({name: part.column(name).to_pylist() for name in part.schema.names if name not in carried})
                made |= {name: part.column(name) for name in carried}
                yield pa.RecordBatch.from_arrays(
                    [_array(made[field.name], field.type) for field in arrow_schema], schema=arrow_schema
                )

    return df.mapInArrow(run, full_schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def utf8(text: str | None) -> bytes:
    """A text's UTF-8 bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")
