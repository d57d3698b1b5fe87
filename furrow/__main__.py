"""CLI entry point: ``python -m furrow JOB --input FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from furrow import jobs
from furrow.runtime import build_session
from furrow.scope import Scope
from furrow.sources.csv_dialect import CsvDialect
from furrow.sources.store import open_store


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}"
        for name in jobs.__all__
    )
    parser = argparse.ArgumentParser(
        prog="furrow",
        description="Run one job of the county farm study and print the start of its result.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="the folder of source tables")
    parser.add_argument(
        "--output", help="where to keep the result and the job's other tables"
    )
    parser.add_argument("--base-year", type=int, default=Scope.base_year)
    parser.add_argument("--current-year", type=int, default=Scope.current_year)
    parser.add_argument(
        "--state", help="study one state, given by name, letters or number"
    )
    parser.add_argument(
        "--study", help="start from the tables that full_study_run saved there"
    )
    parser.add_argument(
        "--weather-fallback",
        action="store_true",
        help="let nearby years stand in for missing ones",
    )
    parser.add_argument(
        "--weather-cohort",
        action="store_true",
        help="keep only counties with base-year weather",
    )
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    csv_group = parser.add_argument_group("how the files of an import are written")
    csv_group.add_argument(
        "--delimiter", default=CsvDialect.delimiter, help="a character, or 'tab'"
    )
    csv_group.add_argument(
        "--encoding", default=CsvDialect.encoding, help="utf-8 or a code page"
    )
    csv_group.add_argument(
        "--title-records", type=int, default=0, help="records before each header"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    weather_flags = args.weather_fallback, args.weather_cohort
    scope = Scope(
        args.base_year, args.current_year, args.state, *weather_flags, args.study
    )
    job_params = inspect.signature(job).parameters
    if scope != Scope() and "scope" not in job_params:
        parser.error(f"{args.job} always covers all years and states")
    try:
        delimiter = "\t" if args.delimiter == "tab" else args.delimiter
        dialect = CsvDialect(delimiter, args.encoding, title_records=args.title_records)
    except (ValueError, LookupError) as exc:
        parser.error(str(exc))
    if dialect != CsvDialect() and "dialect" not in job_params:
        parser.error(f"{args.job} imports no CSV files")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    spark = build_session(f"furrow {args.job}")
    options = {"output_dir": args.output, "scope": scope, "dialect": dialect}
    result_df = job(
        spark,
        args.input,
        **{name: options[name] for name in options if name in job_params},
    )
    if args.output and "output_dir" not in job_params:
        result_df = open_store(spark, args.output).save(result_df, args.job)
    result_df.show(args.show, truncate=False)
    if args.output:
        for name, path in open_store(spark, args.output).paths().items():
            print(f"{name}: {path}")


if __name__ == "__main__":
    main()
