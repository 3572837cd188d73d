"""Reading corpus tables and streaming document columns through Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the corpus folder ``base``, through Spark's own readers."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    The files live in the folder of ``spark.checkpoint.dir``, so a lost executor
    costs no recomputation.  A session without a checkpoint folder gets one from
    ``roadpulse.session.shared_dir``.
    """
    from roadpulse.session import shared_dir

    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def map_text(df: DataFrame, outputs: str, per_task: Callable[[], Callable[[list], dict]],
             keep: list[str], column: str = "text", as_bytes: bool = True) -> DataFrame:
    """Columns ``keep`` of ``df`` beside new ones computed from the texts of ``column``.

    ``per_task`` is called once per task and gives the function that turns a
    list of texts (UTF-8 bytes, or str if ``as_bytes`` is false; None for null)
    into lists or arrays for the columns of the DDL schema ``outputs``.  A call
    sees at most ``SLICE_BYTES`` of text, or one longer text whole.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [outputs])
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{column}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = per_task()
        for batch in batches:
            for part in slices(batch, len(keep)):
                texts = part.column(len(keep))
                if as_bytes:
                    texts = texts.cast(pa.large_binary())
                new = compute(texts.to_pylist())
                arrays = [part.column(i) for i in range(len(keep))]
                arrays += [a if isinstance(a, pa.Array) else pa.array(a) for a in new.values()]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + list(new))
        del compute
        gc.collect()       # a worker serves other stages later, which need the memory

    return rows.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one column stay within ``SLICE_BYTES`` each time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


class WordCache(dict):
    """Results per distinct word, kept by a Python worker up to a number of words.

    Texts repeat most of their words, so a tokenizer sees each word once; the
    limit bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def fill(self, word_lists: list[list]) -> None:
        """Make every word of these lists present."""
        words = set().union(*word_lists)
        if len(self) + len(words) > self.limit:
            self.clear()
        missing = [w for w in words if w not in self]
        self.update(zip(missing, self.compute(missing)))
