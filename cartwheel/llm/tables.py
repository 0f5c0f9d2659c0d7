"""Steps that the text operators share: bounded batches and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import scratch_path

#: Bytes of text that one step of a task holds as arrays.
PIECE_BYTES = 8 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, by: list[str] | None = None) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back; lost executors lose nothing.

    ``by`` names columns that get a folder for each value.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*(by or [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        size = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def held_out(column: str, parts: int, part: int) -> F.Column:
    """Rows kept from learning, by the CRC-32 of the id's text; a row without an id is not held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == part, F.lit(False))


def map_texts(docs: DataFrame, measure: Callable[[pa.Array], dict[str, pa.Array]], schema: str,
              keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """Add columns that ``measure`` derives from the texts of a bounded piece of rows.

    Rows stay where they are: no shuffle, and any order or repetition is kept.
    ``keep`` names the columns to carry along (default: all).  A column of
    ``docs`` with the name of a new one, in any case of letters, is replaced.
    """
    new = T._parse_datatype_string(schema)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    sent = kept if text_column in kept else [*kept, text_column]
    fields = [docs.schema[c] for c in kept] + new.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            found = measure(piece.column(text_column))
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in kept] + [found[c] for c in new.names], [*kept, *new.names])

    return docs.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, T.StructType(fields))
