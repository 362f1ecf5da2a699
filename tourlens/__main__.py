"""Run one scheduled job and store its result.

    python -m tourlens JOB TABLES_DIR OUTPUT_DIR

(Under spark-submit, ship the package with --py-files and call
``tourlens.__main__.main()`` from a one-line launcher script.)

The job's result is written as Parquet to OUTPUT_DIR (replacing it). ``--list``
prints the available jobs. Streaming jobs run until stopped:

    python -m tourlens --stream ingest LANDING_DIR TABLE_DIR CHECKPOINT_DIR
    python -m tourlens --stream counts LANDING_DIR TABLE_DIR CHECKPOINT_DIR
    python -m tourlens --stream enrich LANDING_DIR OUTPUT_DIR CHECKPOINT_DIR --tables TABLES_DIR
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs


def available() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tourlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (landing folder with --stream)")
    parser.add_argument("tables_dir", nargs="?", help="raw tables folder (output folder with --stream)")
    parser.add_argument("output_dir", nargs="?", help="output folder (checkpoint folder with --stream)")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    parser.add_argument("--stream", choices=["ingest", "counts", "enrich"],
                        help="run a streaming job: JOB is then the landing folder")
    parser.add_argument("--tables", help="raw tables folder (catalogue for --stream enrich)")
    parser.add_argument("--every", default="30 seconds", help="trigger interval of a streaming job")
    args = parser.parse_args(argv)
    if args.stream:
        _stream(args, parser)
        return
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, the tables folder and the output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tourlens-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)


def _stream(args, parser) -> None:
    from pyspark.sql import SparkSession

    from .sources.tables import read_table
    from .streaming import views as sv

    landing, out, checkpoint = args.job, args.tables_dir, args.output_dir
    if not (landing and out and checkpoint) or (args.stream == "enrich" and not args.tables):
        parser.error("give the landing, output and checkpoint folders (and --tables for enrich)")
    spark = SparkSession.builder.appName(f"tourlens-stream-{args.stream}").getOrCreate()
    if args.stream == "ingest":
        query = sv.start_ingest(spark, landing, out, checkpoint, args.every)
    elif args.stream == "counts":
        query = sv.start_daily_counts(spark, landing, out, checkpoint, args.every)
    else:
        products = read_table(spark, args.tables, "product_daily")
        query = sv.start_enrich(spark, landing, products, out, checkpoint, args.every)
    query.awaitTermination()


if __name__ == "__main__":
    main()
