"""Helpers the corpus operators share: stored intermediate tables and passes over whole texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import workspace_dir

#: Bytes of text that a task works on at once; a longer text is taken on its own.
PART_BYTES = 4 << 20

#: Turns the texts of one part (bytes, null as empty) into the added columns, in schema order.
Annotator = Callable[[list[bytes]], list[pa.Array]]


def new_folder(df: DataFrame, name: str) -> str:
    """A folder name in the shared working folder that no other run uses."""
    return f"{workspace_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from committed files, which outlive any executor, and values that
    depend on how rows were dealt out (partition numbers, sampled bounds) stay as they were.
    """
    folder = new_folder(df, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_parts(batch: pa.RecordBatch, texts: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch so that long texts don't add up in memory; null texts become empty ones."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        part = batch.slice(start, stop - start)
        yield part, [value or b"" for value in texts(part).cast(pa.binary()).to_pylist()]
        start = stop


def annotate_texts(docs: DataFrame, text: str, added: str, prepare: Callable[[], Annotator]) -> DataFrame:
    """One pass over whole texts without a shuffle.

    Returns a struct ``row`` with every input column, whatever its name, and the columns of
    ``added``.  ``prepare`` runs once per task and returns the function applied to each part of a batch.
    """
    names = [part.split()[0] for part in added.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotate = prepare()
        for batch in batches:
            for part, texts in text_parts(batch, lambda rows: pc.struct_field(rows.column(0), text)):
                yield pa.RecordBatch.from_arrays([part.column(0), *annotate(texts)], names=["row", *names])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"{rows.schema.simpleString()[7:-1].replace('row:', 'row ', 1)}, {added}")
