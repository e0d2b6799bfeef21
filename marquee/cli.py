"""Run one report and write its rows as Parquet.

    spark-submit marquee/cli.py marquee.plans.details:show_detail_upsert \\
        /data/landed /data/reports/show_detail_upsert

The report is named as ``module:function`` (any ``(spark, data_dir)``
function of this package); the session comes from ``spark-submit`` or the
environment (its web UI is left off), and the output folder must not exist
yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def run(spark: SparkSession, report: str, data_dir: str, out: str, files: int | None = None) -> None:
    module, _, name = report.partition(":")
    if not module.startswith("marquee.") or not name:
        raise SystemExit("report must be named as marquee.<module>:<function>")
    fn = getattr(importlib.import_module(module), name)
    df = fn(spark, data_dir)
    if files:
        df = df.repartition(files)
    df.write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("report", help="module:function, e.g. marquee.plans.ranking:booking_rank_load")
    p.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    p.add_argument("out", help="output folder (must not exist)")
    p.add_argument("--files", type=int, default=None, help="number of output files")
    args = p.parse_args(argv)
    spark = (SparkSession.builder.appName(f"marquee {args.report}")
             .config("spark.ui.enabled", "false").getOrCreate())
    run(spark, args.report, args.data_dir, args.out, args.files)


if __name__ == "__main__":
    main()
