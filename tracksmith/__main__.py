"""Command line: run one report job.

    python -m tracksmith --input ROOT --output DIR --job ds|ts|tm [--debug] [--input-format files|tables]

Job names are matched exactly (``daily_statistics``/``ds``,
``transportation_statistics``/``ts``, ``transportation_modes``/``tm``); an
unknown name runs nothing.  ``--input-format files`` reads a raw tree of
``.plt`` and ``labels.txt`` files, ``tables`` the Parquet line tables.
"""

from __future__ import annotations

import argparse
import sys
import time

from tracksmith.plans.jobs import JOB_NAMES, run_named_job
from tracksmith.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracksmith", description="Run a GPS trajectory report job on Spark")
    parser.add_argument("--input", required=True, help="archive root (raw files) or folder of line tables")
    parser.add_argument("--output", required=True, help="folder under which the run folder is made")
    parser.add_argument("--job", required=True, help="one of: " + ", ".join(JOB_NAMES))
    parser.add_argument("--debug", action="store_true", help="also write each intermediate stage")
    parser.add_argument("--input-format", choices=["files", "tables"], default="files")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"tracksmith-{args.job}")
    started = time.time()
    try:
        run = run_named_job(spark, args.job, args.input, args.output, args.debug, args.input_format)
    finally:
        spark.stop()
    if run is None:
        print(f"unknown job {args.job!r}: nothing run", file=sys.stderr)
        return 0
    print(f"{run.job_class} wrote {run.report} in {time.time() - started:.1f}s")
    return 0


if __name__ == "__main__":
    sys.exit(main())
