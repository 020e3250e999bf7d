"""Run a function over whole texts, one Arrow batch at a time, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled together, so that memory does not grow with the batch.
BLOCK_BYTES = 1_000_000

ArrowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_runs(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into runs of at most ``limit`` bytes; a longer text stands alone."""
    start, size = 0, 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist()):
        if end > start and size + length > limit:
            yield texts.slice(start, end - start)
            start, size = end, 0
        size += length
    if start < len(texts):
        yield texts.slice(start)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The runs of ``texts`` as lists; only one of them exists as Python strings at a time."""
    for run in text_runs(texts, limit):
        yield run.to_pylist()


def giving_memory_back(run: ArrowFunction) -> ArrowFunction:
    """``run``, after which a worker returns what Arrow held for it.

    Python workers stay alive between tasks and stages; without this each keeps the most memory
    that any of its tasks took.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return wrapped


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str]], list[tuple]],
    outputs: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col`` and the columns that ``compute`` makes of each text.

    ``compute`` takes a block of texts (null texts arrive empty) and returns one tuple per text,
    with the fields that the DDL string ``outputs`` names. Other columns of ``docs`` are neither
    read nor returned, so their names cannot clash with the outputs.
    """
    fields = StructType.fromDDL(outputs)
    schema = StructType([docs.schema[id_col], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields.fields]
        for batch in batches:
            ids, start = batch.column(0), 0
            for block in text_blocks(batch.column(1)):
                rows = compute(block)
                columns = list(zip(*rows, strict=True))
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, len(block)), *arrays], names=schema.names
                )
                start += len(block)

    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")))
    return texts.mapInArrow(giving_memory_back(run), schema)
