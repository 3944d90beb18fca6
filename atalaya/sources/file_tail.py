"""Tail growing text files as a stream of complete lines: ``(archivo, byte_offset, linea)``.

Spark's file source never re-reads a file it has seen, so bytes appended to a log file
would be missed.  This source keeps one byte offset per file as its stream offset: each
micro-batch covers, per file, the bytes from the committed offset up to the last newline
now present, so a half-written line is emitted only once its newline arrives.  Executor
tasks read each file's new bytes in pieces; the driver only lists files and finds
each file's last newline.  Offsets live in the query checkpoint, so a restart resumes
where the last committed batch ended.

An offset belongs to the content before it, not to a name: it is kept with a mark of the file's first
bytes and of those before the offset.  A file that was renamed goes on from its offset, and a new or
rewritten file under an old name is read from the start.

Paths must be readable from every executor (a shared mount).  ``linea`` is the line
without its ``\\n``; a ``\\r`` written before it stays, as the line was written.
"""

from __future__ import annotations

import glob
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

LINES_SCHEMA = "archivo string, byte_offset bigint, linea string"
_TAIL_CHUNK = 1 << 16
_MARK_BYTES = 4096
# Bytes of a file that one task reads.
SPLIT_BYTES = 128 << 20


def _last_newline_end(path: str, size: int, floor: int) -> int:
    """Offset just past the last newline at or after ``floor`` (``floor`` if none)."""
    with open(path, "rb") as fh:
        pos = size
        while pos > floor:
            start = max(floor, pos - _TAIL_CHUNK)
            fh.seek(start)
            chunk = fh.read(pos - start)
            idx = chunk.rfind(b"\n")
            if idx >= 0:
                return start + idx + 1
            pos = start
    return floor


def _mark(path: str, end: int) -> str:
    """Tells apart what files hold up to ``end``, from their first and last bytes before it."""
    with open(path, "rb") as fh:
        digest = hashlib.sha256(fh.read(min(end, _MARK_BYTES)))
        fh.seek(max(end - _MARK_BYTES, 0))
        digest.update(fh.read(min(end, _MARK_BYTES)))
    return digest.hexdigest()


def _holds(path: str, offset: dict) -> bool:
    """Whether a file still begins with the content that an offset was taken from."""
    return os.path.isfile(path) and os.path.getsize(path) >= offset["end"] and _mark(path, offset["end"]) == offset["mark"]


def _located(offsets: dict[str, dict], files: list[str]) -> dict[str, dict]:
    """Each offset under the name that its file has now: the old one if possible, else one that no other offset has."""
    found = {path: offset for path, offset in offsets.items() if _holds(path, offset)}
    for name, offset in offsets.items():
        if name not in found or found[name] is not offset:
            path = next((p for p in files if p not in found and _holds(p, offset)), None)
            if path:
                found[path] = offset
    return found


class FileRange(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


def _ranges(path: str, start: int, end: int, split_bytes: int = SPLIT_BYTES) -> list[FileRange]:
    """The bytes from ``start`` (where a line begins) to ``end`` in pieces for as many tasks."""
    return [FileRange(path, at, min(at + split_bytes, end)) for at in range(start, end, split_bytes)]


def _read_range(part: FileRange):
    """The lines that begin in a piece; the last one may end in the next."""
    with open(part.path, "rb") as fh:
        if part.start:
            fh.seek(part.start - 1)
            fh.readline()          # the rest of a line that began earlier, or just its newline
        offset = fh.tell()
        while offset < part.end:
            raw = fh.readline()
            yield (part.path, offset, raw[:-1].decode("utf-8", errors="replace"))
            offset += len(raw)


def _files(pattern: str) -> list[str]:
    if os.path.isdir(pattern):
        pattern = os.path.join(pattern, "*")
    return sorted(p for p in glob.glob(pattern) if os.path.isfile(p))


class _Batch(DataSourceReader):
    def __init__(self, options):
        self.pattern = options["path"]

    def partitions(self):
        out = []
        for path in _files(self.pattern):
            end = _last_newline_end(path, os.path.getsize(path), 0)
            if end > 0:
                out.extend(_ranges(path, 0, end))
        return out

    def read(self, partition):
        yield from _read_range(partition)


class _Stream(DataSourceStreamReader):
    def __init__(self, options):
        self.pattern = options["path"]

    def initialOffset(self):
        return {}

    def latestOffset(self):
        ends = {path: _last_newline_end(path, os.path.getsize(path), 0) for path in _files(self.pattern)}
        return {path: {"end": end, "mark": _mark(path, end)} for path, end in ends.items() if end}

    def partitions(self, start, end):
        files = _files(self.pattern)
        known = _located(start, files)
        return [part for path, offset in _located(end, files).items()
                for part in _ranges(path, known[path]["end"] if path in known else 0, offset["end"])]

    def read(self, partition):
        yield from _read_range(partition)

    def commit(self, end):
        pass


class GrowingLines(DataSource):
    """Data source ``growing_lines``: option ``path`` is a folder or a glob of text files."""

    @classmethod
    def name(cls):
        return "growing_lines"

    def schema(self):
        return LINES_SCHEMA

    def reader(self, schema):
        return _Batch(self.options)

    def streamReader(self, schema):
        return _Stream(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(GrowingLines)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame of complete lines appended to the files under ``path``."""
    register(spark)
    return spark.readStream.format("growing_lines").option("path", path).load()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch DataFrame of every complete line of the files under ``path``."""
    register(spark)
    return spark.read.format("growing_lines").option("path", path).load()
