"""CLI entry point: ``python -m ledgerflow.llm <report> --input <folder> --output <new folder>``.

The report is written as Parquet to the ``report`` subdirectory of the output folder. Archives and
token shards are written to the ``files`` subdirectory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerflow.llm import queries
from ledgerflow.session import build_session, discarding_intermediates

WRITERS = (queries.archived_pages, queries.token_shards)
REPORTS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_findings,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    *WRITERS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line."""
    parser = argparse.ArgumentParser(
        prog="ledgerflow.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the results"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    options = {"out_dir": f"{args.output}/files"} if args.report in WRITERS else {}
    spark = SparkSession.getActiveSession() or build_session()
    with discarding_intermediates(spark):
        args.report(spark, args.input, **options).write.parquet(f"{args.output}/report")


if __name__ == "__main__":
    main()
