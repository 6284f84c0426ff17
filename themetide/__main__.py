"""Command line: run a job over a folder of landed tables.

    python -m themetide prepare  <folder> <output>   validated table, reports, six rollups
    python -m themetide house    <folder> <output>   per-house scores and report
    python -m themetide pooled   <folder> <output>   pooled scores and report
    python -m themetide feed     <folder> <output>   parse the CSV feed and roll it up

On a cluster, submit with ``spark-submit -m themetide ...`` and set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from themetide.plans import detection, preparation
from themetide.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="themetide")
    parser.add_argument("job", choices=["prepare", "house", "pooled", "feed"])
    parser.add_argument("folder", help="folder holding the landed Parquet tables")
    parser.add_argument("output", help="folder the job writes to")
    parser.add_argument("--compression", default="snappy")
    args = parser.parse_args(argv)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session()
    if args.job == "prepare":
        preparation.prepare(spark, args.folder, args.output, args.compression)
    elif args.job == "house":
        detection.house_scores(spark, args.folder, os.path.join(args.output, "scores"))
        detection.house_summary(spark, args.folder, os.path.join(args.output, "report"))
    elif args.job == "pooled":
        detection.pooled_scores(spark, args.folder, os.path.join(args.output, "scores"))
        detection.pooled_summary(spark, args.folder, os.path.join(args.output, "report"))
    else:
        preparation.csv_feed_rollup(spark, args.folder, args.output)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
