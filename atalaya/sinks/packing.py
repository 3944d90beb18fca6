"""Packing of a daily dataset's closed days: many small files become few.

A packed day is written beside the batches that it holds, and takes their place when a new list of packed
batches is complete.  Readers take the newest complete list: they see a day's old files or its new ones, also
when packing breaks off.  A batch that comes later stands beside the packed day until it is packed again.

The replaced files stay, for readers that started before.  ``replaced_folders`` names them, so that whoever
keeps the storage can remove them later.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.sinks import versions

TARGET_BYTES = 128 * 1024 * 1024
# Events are written once or twice and kept: a smaller file is worth a little more time.
COMPRESSION = "zstd"
# Days that are packed at the same time; most need one task.
DAYS_TOGETHER = 16
LIST_SCHEMA = "event_date string, batch_id string, pack string"


def _packed(spark: SparkSession, path: str) -> dict[tuple[str, str], str]:
    """The pack that holds each packed (event_date, batch_id)."""
    lists = f"{path}/_packed/lists"
    complete = versions.complete_versions(spark, lists)
    if not complete:
        return {}
    rows = spark.read.schema(LIST_SCHEMA).parquet(versions.version_path(lists, complete[-1])).collect()
    return {(row["event_date"], row["batch_id"]): row["pack"] for row in rows}


def _batches(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """(event_date, batch_id) of every folder that a batch has written."""
    found = paths.matching(spark, f"{path}/event_date=*/batch_id=*")
    return {tuple(level.split("=", 1)[1] for level in folder.split("/")[-2:]) for folder in found}


def _batch_folder(path: str, piece: tuple[str, str]) -> str:
    return f"{path}/event_date={piece[0]}/batch_id={piece[1]}"


def _frames(spark: SparkSession, path: str, packed: dict[tuple[str, str], str], loose: Collection[tuple[str, str]],
            schema: str | None = None) -> list[DataFrame]:
    """One frame over the packed days and one over the batches that no pack holds."""
    days = f"{path}/_packed/days"
    folders = {days: {f"{days}/pack={pack}/event_date={day}" for (day, _), pack in packed.items()},
               path: {_batch_folder(path, piece) for piece in loose}}
    reader = spark.read.schema(schema) if schema else spark.read
    return [reader.option("basePath", base).parquet(*sorted(below)) for base, below in folders.items() if below]


def packed_frames(spark: SparkSession, path: str, schema: str | None = None) -> list[DataFrame]:
    """What readers see of a dataset with packed days; nothing when no day was packed yet."""
    packed = _packed(spark, path)
    return _frames(spark, path, packed, _batches(spark, path) - packed.keys(), schema) if packed else []


def _day_files(frames: list[DataFrame]) -> DataFrame:
    files = [f.select("event_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")) for f in frames]
    each = reduce(DataFrame.unionByName, files).groupBy("event_date", "file").agg(F.count(F.lit(1)).alias("events"), F.max("size").alias("size"))
    return each.groupBy("event_date").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def day_files(spark: SparkSession, path: str) -> DataFrame | None:
    """(event_date, events, files, bytes) of the data files that readers see; None for an empty dataset."""
    packed = _packed(spark, path)
    frames = _frames(spark, path, packed, _batches(spark, path) - packed.keys())
    return _day_files(frames) if frames else None


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the batches that packed days stand for; no reader that starts now opens them."""
    return sorted(_batch_folder(path, piece) for piece in _packed(spark, path).keys() & _batches(spark, path))


def pack_days(spark: SparkSession, path: str, before: date, target_bytes: int = TARGET_BYTES, unfinished: Collection[str] = ()) -> int:
    """Pack every day before ``before`` that has more files than its size asks for; returns how many were packed.

    Days that hold one of the ``unfinished`` batches wait, since such a batch will be written again.
    """
    packed, batches = _packed(spark, path), _batches(spark, path)
    loose = batches - packed.keys()
    waiting = {day for day, batch in loose if batch in unfinished}
    frames = _frames(spark, path, packed, loose)
    if not frames:
        return 0
    plan = {}
    for row in _day_files(frames).where(F.col("event_date") < F.lit(before)).orderBy("event_date").toLocalIterator():
        wanted = max(1, ceil(row["bytes"] / target_bytes))
        if row["files"] > wanted and str(row["event_date"]) not in waiting:
            plan[row["event_date"]] = wanted
    if not plan:
        return 0
    pack = f"{1 + max((int(n.split('=')[1]) for n in paths.folders(spark, f'{path}/_packed/days')), default=0):09d}"

    def join_files(day: date) -> None:
        """Each task reads whole files of the day and writes them as one, so no row moves between tasks."""
        pieces = (f.where(F.col("event_date") == F.lit(day)).drop("event_date", "batch_id", "pack") for f in frames)
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), pieces)
        rows.coalesce(plan[day]).write.parquet(f"{path}/_packed/days/pack={pack}/event_date={day}", compression=COMPRESSION)

    with ThreadPoolExecutor(DAYS_TOGETHER) as pool:
        list(pool.map(join_files, plan))
    days = {str(day) for day in plan}
    now = packed | {piece: pack for piece in packed.keys() | loose if piece[0] in days}
    versions.write_version(spark.createDataFrame([(*piece, held) for piece, held in sorted(now.items())], LIST_SCHEMA), f"{path}/_packed/lists")
    return len(plan)
