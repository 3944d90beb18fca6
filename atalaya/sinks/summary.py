"""The dated KPI summary table: created if absent, validated before writes, upserted by key.

Parquet has no MERGE, so a change writes the dates that it touches as a new version (see ``versions``);
readers take each date from the newest version that holds it.  Every so many versions one holds the
whole table, and readers start there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.operators import warehouse
from atalaya.sinks.versions import complete_versions, next_version, version_path, write_version

SUMMARY_SCHEMA = ("dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
                  "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date")
# Versions with a number that this divides hold all dates.
WHOLE_EVERY = 50


class SummaryRejected(Exception):
    """A summary batch broke the table's rules and was not written."""


class SummaryTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame) -> None:
        write_version(rows.select(*warehouse.SUMMARY_COLUMNS).coalesce(1), self.path)

    def ensure(self) -> None:
        """Create the table (empty, with its schema) if it does not exist."""
        if not complete_versions(self.spark, self.path):
            self._write(self.spark.createDataFrame([], SUMMARY_SCHEMA))

    def read(self) -> DataFrame:
        done = complete_versions(self.spark, self.path)
        first = max((n for n in done if n % WHOLE_EVERY == 0), default=0)
        version = F.regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]*$", 1).cast("int")
        stored = (self.spark.read.schema(SUMMARY_SCHEMA).parquet(*(version_path(self.path, n) for n in done if n >= first))
                  .select(*warehouse.SUMMARY_COLUMNS, version.alias("version")))
        newest = stored.groupBy(F.col("fecha_calculo").alias("day")).agg(F.max("version").alias("newest"))
        return (stored.join(newest, stored["fecha_calculo"].eqNullSafe(newest["day"]) & (stored["version"] == newest["newest"]))
                .select(*warehouse.SUMMARY_COLUMNS))

    def load(self, rows: DataFrame) -> None:
        """Replace the dates present in ``rows`` with exactly those rows."""
        self.ensure()
        rows = rows.select(*warehouse.SUMMARY_COLUMNS)
        if next_version(self.spark, self.path) % WHOLE_EVERY == 0:
            dates = rows.select(F.col("fecha_calculo").alias("day")).distinct()
            stored = self.read()
            rows = rows.unionByName(stored.join(dates, stored["fecha_calculo"].eqNullSafe(dates["day"]), "left_anti"))
        self._write(rows)

    def _stage(self, batch: DataFrame) -> DataFrame:
        """Write a batch beside the table, so that checking and loading it don't compute it again."""
        staged = f"{self.path}__batches/{uuid.uuid4().hex[:12]}"
        batch.write.parquet(staged)
        return self.spark.read.schema(batch.schema).parquet(staged)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch; raises ``SummaryRejected`` before writing anything
        when a row breaks a rule (null or overlong text, decimal overflow, repeated key).
        All violations are saved beside the table, in the folder that the error names."""
        self._upsert_staged(self._stage(batch))

    def upsert_dimensions(self, batch: DataFrame) -> dict[str, str]:
        """Upsert each dimension of a batch as a unit; returns the rejected ones with the reason."""
        batch, rejected = self._stage(batch), {}
        for row in batch.select("dimension").distinct().orderBy(F.desc("dimension")).collect():
            try:
                self._upsert_staged(batch.where(F.col("dimension").eqNullSafe(row["dimension"])))
            except SummaryRejected as exc:
                rejected[row["dimension"]] = str(exc)
        return rejected

    def _upsert_staged(self, batch: DataFrame) -> None:
        violations = warehouse.validate_summary_rows(batch)
        if violations.limit(1).count():
            rejects = f"{self.path}__rejected/{uuid.uuid4().hex[:12]}"
            violations.write.parquet(rejects)
            raise SummaryRejected(f"batch rejected; all violations are in {rejects}")
        batch = warehouse.narrow_summary(batch)
        stored = self.read().join(batch.select("fecha_calculo").distinct(), "fecha_calculo", "left_semi")
        self.load(warehouse.upsert_summary(stored, batch))
