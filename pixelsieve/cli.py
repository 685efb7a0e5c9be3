"""Run any job over a folder of stage tables from the command line.

    spark-submit pixelsieve/cli.py holdout_quality_report /data/tables --out /data/reports/holdout
    python -m pixelsieve.cli lost_rows /data/tables --show 20

Each job reads ``<base_dir>/<table>.parquet``; its result is written as
Parquet to ``--out`` (replacing earlier output) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def jobs() -> dict:
    from pixelsieve.plans import feature_extraction, feature_jobs, image_audits, image_preprocessing, ingest, \
        model_jobs, run_logs, score_reports, verification

    table = {}
    for module in (feature_extraction, feature_jobs, image_audits, image_preprocessing, ingest, model_jobs,
                   run_logs, score_reports, verification):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                table[name.removesuffix("_job")] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per stage table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pixelsieve.session import build_session

    spark = build_session(f"pixelsieve-{args.job}", master=args.master)
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
