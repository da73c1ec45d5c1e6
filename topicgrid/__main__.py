"""Command line: run a job over a folder of tables, or build a grid and ask it about boxes.

    python -m topicgrid run JOB TABLES_DIR
    python -m topicgrid build-grid POINTS STORE X0 Y0 X1 Y1 SIZE
    python -m topicgrid ask STORE X0 Y0 X1 Y1 [--threshold WEIGHT]

JOB is a function name from topicgrid.plans (jobs, analyses or streams), for
example answer_area_requests. POINTS is a Parquet table of points and STORE the
folder to keep the grid in. `ask` reads the store alone.
"""

from __future__ import annotations

import argparse
import math

from pyspark.sql import SparkSession

from topicgrid.operators.area import DEFAULT_THRESHOLD
from topicgrid.plans import analyses, jobs, streams
from topicgrid.schemas import POINTS


def find_job(name: str):
    for module in (jobs, analyses, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def finite(text: str) -> float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(text)
    return value


def parse(arguments=None) -> argparse.Namespace:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--show", type=int, default=20, help="rows to print")
    common.add_argument("--out", help="write the result as Parquet here instead of printing it")
    common.add_argument("--master")
    parser = argparse.ArgumentParser(prog="topicgrid")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", parents=[common])
    run.add_argument("job")
    run.add_argument("tables_dir")
    build = commands.add_parser("build-grid", parents=[common])
    build.add_argument("points")
    ask = commands.add_parser("ask", parents=[common])
    ask.add_argument("--threshold", type=finite, default=DEFAULT_THRESHOLD)
    for command in (build, ask):
        command.add_argument("store")
        for bound in ("x0", "y0", "x1", "y1"):
            command.add_argument(bound, type=finite)
    build.add_argument("size", type=finite)
    return parser.parse_args(arguments)


def main(arguments=None) -> None:
    args = parse(arguments)
    builder = SparkSession.builder.appName(f"topicgrid-{args.command}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = None
    if args.command == "run":
        result = find_job(args.job)(spark, args.tables_dir)
    elif args.command == "build-grid":
        points = spark.read.schema(POINTS).parquet(args.points)
        jobs.store_grid(points, args.store, args.x0, args.y0, args.x1, args.y1, args.size)
    else:
        result = jobs.ask_store(spark, args.store, args.x0, args.y0, args.x1, args.y1, args.threshold)
    if result is not None and args.out:
        result.write.mode("overwrite").parquet(args.out)
    elif result is not None:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
