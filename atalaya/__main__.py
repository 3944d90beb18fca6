"""Run one job from the command line, as a scheduler would.

    python -m atalaya JOB FOLDER [--output PATH] [--conf atalaya.as_of=...] [--master URL]

JOB is any job of ``atalaya.plans`` (for example activity_enrichment, daily_kpi_summary,
quality_checks, ingest_all_feeds).  The result is written to ``--output`` as Parquet, or
its first rows are printed.  The daily KPI job exits with status 2 when a dimension's
batch was rejected, and the quality job when its gate fires; both save their tables first.
"""

from __future__ import annotations

import argparse
import sys

from atalaya.plans import catalog, dashboards, enrichment, ingest, insights, kpis, maintenance, quality, read_log, streams
from atalaya.session import build_session

MODULES = (enrichment, dashboards, ingest, quality, streams, kpis, catalog, read_log, insights, maintenance)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="atalaya", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="session setting key=value")
    args = parser.parse_args(argv)
    extra = dict(c.split("=", 1) for c in args.conf)
    spark = build_session(f"atalaya-{args.job}", master=args.master, extra=extra)
    failed = False
    if args.job == "daily_kpi_summary":
        run = kpis.daily_kpi_run(spark, args.folder)
        result, failed = run.table, bool(run.rejected)
    elif args.job == "quality_checks":
        run = quality.quality_run(spark, args.folder)
        result, failed = run.result, run.failed
    elif args.job == "quality_gate":
        result = quality.quality_gate(spark, args.folder)
        failed = result.first()["failed"]
    else:
        result = find_job(args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 2 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
