"""Run one corpus job from the command line."""

import argparse

from pharmaloom.llm import queries
from pharmaloom.session import build_session
from pharmaloom.storage.scratch import temporary_scratch
from pharmaloom.storage.tables import write_table_atomically

JOBS = (
    queries.quality_scores,
    queries.quality_verdicts,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.secret_spans,
    queries.mixing_schedule,
    queries.shard_manifest,
    queries.piece_tokens,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pharmaloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the corpus"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of a preview"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        result = args.job(spark, args.data)
        if args.save:
            write_table_atomically(result, args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
