"""Incremental reads of the polled feeds: id-range scans with a high-water mark, document
scans past a saved position, and per-file log tails past saved byte offsets.

Range predicates are plain filters, so Parquet and JDBC sources receive them as pushed
filters; only scalars (the next cursor or position) are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.operators import feeds


def scan_id_range(events: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo < id <= hi`` (either bound optional)."""
    if lo is not None:
        events = events.where(F.col("id") > F.lit(int(lo)))
    if hi is not None:
        events = events.where(F.col("id") <= F.lit(int(hi)))
    return events


def cursor_high_water_mark(events: DataFrame, cursor: int | None = None) -> DataFrame:
    """One row: rows past ``cursor`` and the next cursor (their greatest id, or the old one)."""
    new = scan_id_range(events.select("id"), cursor)
    old = F.lit(cursor).cast("bigint") if cursor is not None else F.lit(None).cast("bigint")
    return new.agg(F.coalesce(F.max("id"), old).alias("cursor"), F.count(F.lit(1)).alias("rows_read"))


def documents_after(forum: DataFrame, position: str | None = None, upto: str | None = None) -> DataFrame:
    """Distinct documents whose ``_id`` (as lower-case hex) is past ``position`` and at most ``upto``."""
    docs = forum
    if position is not None:
        # Capitals sort before small letters, so the first test holds for every later id and reaches the scan.
        docs = docs.where((F.col("_id") > F.lit(position.upper())) & (F.lower("_id") > F.lit(position.lower())))
    if upto is not None:
        docs = docs.where(F.lower("_id") <= F.lit(upto.lower()))
    return feeds.distinct_documents(docs)


def document_batches(forum: DataFrame, position: str | None, size: int) -> DataFrame:
    """Cut the documents past ``position`` into batches of ``size`` in id order: batch, documents, first_id, last_id.

    Ids are dealt out by range and numbered within each part; only the parts' sizes are added up in one place.
    """
    past = documents_after(forum.select("_id"), position).select("_id", F.lower("_id").alias("id"))
    numbered = (past.repartitionByRange("id").sortWithinPartitions("id")
                .select("_id", "id", F.monotonically_increasing_id().alias("n"))
                .select("_id", "id", F.expr("n >> 33").alias("part"), F.expr("n & 8589934591").alias("at")).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    batch = F.floor((F.col("start") + F.col("at")) / size).cast("int") + 1
    return (numbered.join(starts, "part").groupBy(batch.alias("batch"))
            .agg(F.count(F.lit(1)).alias("documents"), F.min_by("_id", "id").alias("first_id"), F.max_by("_id", "id").alias("last_id")))


def document_batch(column: str, ends: Sequence[str]) -> Column:
    """The place, from 0, of the first of ``ends`` (ascending ids) that a document's id does not exceed."""
    last = np.array([end.lower() for end in ends], dtype=object)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(last, ids.to_numpy(dtype=object)))

    return place(F.lower(column)) if len(ends) > 1 else F.lit(0)


def next_document_position(docs: DataFrame, position: str | None) -> str | None:
    """Greatest ``_id`` among ``docs`` (one scalar), or ``position`` when there are none."""
    row = docs.agg(F.max_by("_id", F.lower("_id")).alias("p")).first()
    return row["p"] if row["p"] is not None else position


def scan_documents_incremental(forum: DataFrame, position: str | None = None) -> DataFrame:
    """Documents past ``position``, each once, with the next position on every row."""
    docs = documents_after(forum, position)
    nxt = next_document_position(docs, position)
    return docs.select(*feeds.FORUM_COLUMNS, F.lit(nxt).cast("string").alias("next_position"))


# Salt buckets for joins keyed by file name: a file holding most lines is spread over this
# many tasks, and each per-file row is replicated this many times.
FILE_SALT_BUCKETS = 32


def join_per_file(lines: DataFrame, per_file: DataFrame, how: str = "inner",
                  buckets: int = FILE_SALT_BUCKETS) -> DataFrame:
    """Join line rows to small per-file rows on ``archivo``, salted so a hot file does not
    land in one task.  The salt is a hash of the line's offset, so retries see the same
    split; the per-file side is replicated once per bucket."""
    salted = lines.withColumn("_salt", F.pmod(F.xxhash64("byte_offset"), F.lit(buckets)))
    copies = per_file.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, ["archivo", "_salt"], how).drop("_salt")


def tail_lines(lines: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Distinct lines at or past each file's saved offset (files without one start at 0),
    with each file's next offset: its last line's offset plus its UTF-8 length plus one.

    Next offsets come from a per-file partial aggregate joined back on the file name with a
    salted join, so a file holding most lines is neither reduced nor joined in one task.
    Copies don't change a file's end; they are removed last, so that lines move once for both.
    """
    if offsets is not None:
        lines = (join_per_file(lines, offsets.select("archivo", F.col("offset").alias("_from")), "left")
                 .where(F.col("byte_offset") >= F.coalesce("_from", F.lit(0))))
    lines = lines.select("archivo", "byte_offset", "linea")
    ends = (lines.groupBy("archivo")
            .agg(F.max(F.col("byte_offset") + F.octet_length("linea") + F.lit(1)).alias("next_offset")))
    return join_per_file(lines, ends).select("archivo", "byte_offset", "linea", "next_offset").distinct()


def lines_in_ranges(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct lines with ``lo <= byte_offset < hi`` for their file's range."""
    r = ranges.select(F.col("part").alias("archivo"), F.col("lo").cast("bigint").alias("_lo"),
                      F.col("hi").cast("bigint").alias("_hi"))
    return feeds.distinct_log_lines(join_per_file(lines, r).where(
        (F.col("byte_offset") >= F.col("_lo")) & (F.col("byte_offset") < F.col("_hi"))))
