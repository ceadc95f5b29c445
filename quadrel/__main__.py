"""Runs jobs and reports on an export folder and writes their results as Parquet.

Usage::

    python -m quadrel JOB EXPORT_FOLDER OUTPUT
    python -m quadrel report FOLDER OUTPUT NAME [PARAMETER=VALUE ...]
    python -m quadrel close-term EXPORT_FOLDER BATCH RUN_FOLDER [--report NAME [PARAMETER=VALUE ...]] ...
    python -m quadrel --list
    spark-submit --py-files quadrel.zip quadrel/__main__.py JOB EXPORT_FOLDER OUTPUT

``JOB`` is the name of a function in :mod:`quadrel.jobs`.  ``OUTPUT`` must
not exist yet; the result is written there, so nothing is collected to the
driver.  Jobs that change tables also keep their own copy under the
session's ``spark.checkpoint.dir``.

``report`` takes the report's own parameters, and a ``FOLDER`` that is an export or the
``RUN_FOLDER`` of a closed term.  ``close-term`` loads the export, adds the enrollments of
the Parquet table ``BATCH``, updates the credit totals and writes the reports asked for.
Run it again with the same folder if it stopped.
"""

from __future__ import annotations

import argparse
import sys

from quadrel import cli


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    command = argv[0] if argv and argv[0] in ("report", "close-term") else "job"
    parser = argparse.ArgumentParser(prog="quadrel", description=__doc__.splitlines()[0])
    if command == "job":
        parser.add_argument("job", nargs="?", help="job to run, see --list")
        parser.add_argument("export", nargs="?", help="folder holding <table>.parquet")
        parser.add_argument("output", nargs="?", help="new folder for the result")
        parser.add_argument("--list", action="store_true", help="list the jobs and exit")
        args = parser.parse_args(argv)
        if args.list:
            print("\n".join(cli.job_names()))
            return 0
        if not (args.job and args.export and args.output):
            parser.error("JOB, EXPORT_FOLDER and OUTPUT are required")
    elif command == "report":
        parser.add_argument("folder", help="export, or run folder of a closed term")
        parser.add_argument("output", help="new folder for the result")
        parser.add_argument("name", help="name of the report")
        parser.add_argument("parameters", nargs="*", metavar="PARAMETER=VALUE")
        args = parser.parse_args(argv[1:])
    else:
        parser.add_argument("export", help="folder holding <table>.parquet")
        parser.add_argument("batch", help="Parquet table of new enrollments")
        parser.add_argument("run", help="folder for the term's tables and reports")
        parser.add_argument("--report", nargs="+", action="append", default=[], metavar=("NAME", "PARAMETER=VALUE"))
        args = parser.parse_args(argv[1:])

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quadrel {argv[0]}").getOrCreate()
    if command == "job":
        cli.run_job(spark, args.job, args.export, args.output)
    elif command == "report":
        cli.write_report(spark, args.folder, args.output, args.name, args.parameters)
    else:
        cli.run_term_close(spark, args.export, args.batch, args.run, args.report)
    return 0


if __name__ == "__main__":
    sys.exit(main())
