"""Command line, for ``python -m fleetpulse`` or ``spark-submit fleetpulse/__main__.py``.

    python -m fleetpulse report latest_vehicle_status /data/tables /data/out/status
    spark-submit --py-files fleetpulse.zip fleetpulse/__main__.py pipeline \\
        kafka://broker:9092/car kafka://broker:9092 s3a://bucket/checkpoints/fleet \\
        --archive s3a://bucket/archive --region eu

``report`` runs one batch job over a tables folder and writes its rows as Parquet.
``pipeline`` starts the streaming application (messages and raw archive) and runs until
stopped, or until the input is drained with ``--once``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetpulse.plans import archive, charts, jobs, regional, reports, streams

MODULES = [jobs, reports, charts, archive, regional, streams]


def job_names() -> dict:
    """Every job of the plans modules that takes ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one batch job and write its rows as Parquet")
    report.add_argument("job", choices=sorted(job_names()))
    report.add_argument("tables_dir")
    report.add_argument("output")
    pipeline = sub.add_parser("pipeline", help="run the streaming application")
    pipeline.add_argument("source")
    pipeline.add_argument("output")
    pipeline.add_argument("checkpoint")
    pipeline.add_argument("--region", default="eu")
    pipeline.add_argument("--archive", help="folder of the raw archive; needed when the output is Kafka")
    pipeline.add_argument("--once", action="store_true", help="process what is available, then stop")
    pipeline.add_argument("--no-recommendations", action="store_true")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"fleetpulse-{args.command}")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if args.command == "report":
        job_names()[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
        return
    from fleetpulse.streaming.jobs import run_pipeline

    queries = run_pipeline(
        spark,
        args.source,
        args.output,
        args.checkpoint,
        region=args.region,
        archive_root=args.archive,
        emit_recommendations=not args.no_recommendations,
        available_now=args.once,
    )
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
