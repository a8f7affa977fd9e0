"""Adding columns that Python computes from Arrow batches.

Texts arrive in batches of bounded size, and every computation sees slices of
a few megabytes of text, so long documents do not pile up in a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

SLICE_BYTES = 2 << 20
GROUP_BYTES = 32 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches handed to Python by rows and by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more than texts). Null reads as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut at rows so that each slice holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def groups(parts: Iterable[pa.RecordBatch], text: str, size: int = GROUP_BYTES) -> Iterator[list[pa.RecordBatch]]:
    """Slices in lists that hold about ``size`` bytes of text each."""
    held, total = [], 0
    for part in parts:
        held.append(part)
        total += int(text_bytes(part.column(text))[1][-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def add_columns(df: DataFrame, added: dict[str, T.DataType], text: str,
                compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``compute`` makes from each slice; columns of the same names or in ``drop`` go."""
    return add_columns_together(df, added, text, lambda parts: map(compute, parts), drop, size=0)


def add_columns_together(df: DataFrame, added: dict[str, T.DataType], text: str,
                         compute: Callable[[list[pa.RecordBatch]], Iterable[dict[str, pa.Array]]],
                         drop: tuple[str, ...] = (), size: int = GROUP_BYTES) -> DataFrame:
    """Like ``add_columns``, but ``compute`` sees the slices of about ``size`` bytes of text at once.

    Lookups in a large index can thus be answered together, so that each part of the index is read once for all.
    """
    bound_batches(df.sparkSession)
    names = {name.lower() for name in (*added, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])

    def run(batches):
        for parts in groups(slices(batches, text), text, size):
            for part, columns in zip(parts, compute(parts)):
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [columns[n] for n in added],
                                                 names=schema.names)

    return df.mapInArrow(run, schema)


def ragged(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[b:b + n]`` of every pair (b, n), one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(begins - (ends - lengths), lengths) + np.arange(total)]


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Lists of the given lengths over one flat array."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
