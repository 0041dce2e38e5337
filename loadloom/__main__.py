"""Command-line entry point: ``python -m loadloom JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from loadloom.jobs import chain, classification, ingest, regression
from loadloom.jobs.workspace import Workspace
from loadloom.session import build_session
from loadloom.settings import Settings

JOBS = {
    job.__name__: job
    for job in (
        chain.raw_to_forecast_scores,
        *(step.job for step in chain.STEPS.values()),
        ingest.ingest_station_workbooks,
        ingest.ingest_dr_workbooks,
        ingest.upsert_load_deliveries,
        ingest.compact_load_deliveries,
        regression.search_regressors,
        regression.next_hour_forecast,
        regression.compare_model_iterations,
        classification.search_classifiers,
    )
}


def parse_setting(assignment: str) -> tuple[str, object]:
    """Parse a ``name=value`` override, decoding the value as JSON or falling back to a string."""
    name, _, raw_value = assignment.partition("=")
    if name not in {field.name for field in fields(Settings)}:
        raise argparse.ArgumentTypeError(f"unknown setting {name}")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return name, tuple(value) if isinstance(value, list) else value


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="loadloom", description="Run a batch job.")
    parser.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
    parser.add_argument("input", help="the folder of raw inputs")
    parser.add_argument("output", help="the folder for tables, reports and models")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set", action="append", default=[], type=parse_setting, metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--also",
        action="append",
        default=[],
        choices=chain.OPTIONAL_JOBS,
        help="a further job for raw_to_forecast_scores to run",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.also and job is not chain.raw_to_forecast_scores:
        parser.error("--also only goes with raw_to_forecast_scores")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    workspace = Workspace(spark, args.input, args.output, Settings(**dict(args.set)))
    result = job(workspace, args.also) if args.also else job(workspace)
    result.show()


if __name__ == "__main__":
    main()
