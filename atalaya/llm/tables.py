"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from atalaya.session import new_work_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder; any store that Spark can read will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fit_in_task(sample: DataFrame, order: list[str], learn: Callable[[pa.Table], bytes]) -> bytes | None:
    """Run ``learn`` in one task over a sample of bounded size, and bring back the bytes it makes; None without rows.

    The rows come sorted by the ``order`` columns, so that a model doesn't depend on how the sample was dealt.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([learn(pa.Table.from_batches(rows))], pa.binary())], ["model"])

    made = sample.repartition(1).sortWithinPartitions(*order).mapInArrow(run, "model binary").first()
    return made and made[0]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: A-Z in lower case, split at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def text_slices(texts: pa.Array, rows: int = 512) -> Iterator[list[str | None]]:
    """The texts of an Arrow column, a few hundred at a time, to bound the memory of a task."""
    for at in range(0, len(texts), rows):
        yield texts.slice(at, rows).to_pylist()
