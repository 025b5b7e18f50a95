"""Run one job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pharmaloom.catalogue.inputs import SOURCES, resolve_source_paths
from pharmaloom.plans import (
    features,
    graph_audits,
    graph_files,
    graph_tables,
    ingredients,
    integration,
    join_audits,
    json_files,
    labels,
    market,
    models,
    price_audits,
    price_files,
    recovery,
    steps,
)
from pharmaloom.session import build_session
from pharmaloom.storage.scratch import temporary_scratch
from pharmaloom.streaming import classes, declarations, statements
from pharmaloom.streaming.runner import Pace

JOB_MODULES = (
    price_files,
    price_audits,
    recovery,
    json_files,
    graph_files,
    graph_tables,
    graph_audits,
    ingredients,
    market,
    join_audits,
    integration,
    labels,
    features,
    models,
    declarations,
    statements,
    classes,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _source_location(text: str) -> tuple[str, str]:
    source, _, path = text.partition("=")
    if source not in SOURCES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a NAME out of {list(SOURCES)}"
        )
    return source, path


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pharmaloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument(
            "--data", help="folder with a <source>.parquet for each source"
        )
        job_parser.add_argument(
            "--source",
            type=_source_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a source that is kept elsewhere, or as delivered files",
        )
        job_parser.add_argument(
            "--save", help="new folder for the result; else a preview is printed"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name == "out_dir":
                job_parser.add_argument(
                    "--out-dir", help="folder for what the job stores"
                )
            elif param.name == "pace":
                job_parser.add_argument(
                    "--every",
                    dest="pace",
                    type=lambda interval: Pace(interval=interval),
                    default=param.default,
                    metavar="INTERVAL",
                    help='keep running, with a micro-batch every so often, such as "5 minutes"',
                )
            elif type(param.default) in (int, float, str):
                job_parser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=type(param.default),
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.data and not args.source:
        parser.error("say where the sources are, with --data or --source")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pharmaloom").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    data = resolve_source_paths(args.data or {}, **dict(args.source))
    option_names = list(inspect.signature(job).parameters)[2:]
    options = {
        name: value for name, value in vars(args).items() if name in option_names
    }
    spark = build_session(args.master)
    with temporary_scratch(spark):
        result = job(spark, data, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=60)
