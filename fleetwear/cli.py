"""The command line: list the jobs, run one, or import CSV files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fleetwear.catalog import JOBS
from fleetwear.plans.ingestion import import_csv_delivery
from fleetwear.session import build_session
from fleetwear.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits with an error if the job fails."""
    parser = argparse.ArgumentParser(prog="fleetwear", description=__doc__)
    add_parser = parser.add_subparsers(required=True).add_parser
    add_job_commands(add_parser, JOBS)
    csv_parser = add_parser(
        "import-csv",
        parents=[_spark_options()],
        help="make input tables from two CSV files",
    )
    csv_parser.add_argument("original", help="the CSV file of the reference cohort")
    csv_parser.add_argument(
        "augmented", help="the same records with the current cohort appended"
    )
    csv_parser.set_defaults(action=_import_csv)
    run_command(parser.parse_args(argv))


def add_job_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> None:
    """Register the ``list`` and ``run`` subcommands for the given jobs."""
    add_parser("list", help="show every job and what it does").set_defaults(
        action=_list_jobs, jobs=jobs
    )
    run_parser = add_parser("run", parents=[_spark_options()], help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--output-dir",
        required=True,
        help="the workspace for tables, reports and models",
    )
    run_parser.set_defaults(action=_run_job, jobs=jobs)


def run_command(options: argparse.Namespace) -> None:
    """Configure job logging and dispatch the parsed command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetwear").setLevel(logging.INFO)
    options.action(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in options.jobs.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = options.jobs[options.job]
    job_kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    workspace = Workspace.open(spark, options.output_dir)
    workspace.publish(
        job(spark, options.data_dir, **job_kwargs), f"results/{options.job}"
    ).show(truncate=80)
    print(f"The whole result is in {workspace.path('results')}/{options.job}")


def _import_csv(options: argparse.Namespace) -> None:
    import_csv_delivery(
        build_session(options.master),
        options.original,
        options.augmented,
        options.data_dir,
    )


def _spark_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    return parser
