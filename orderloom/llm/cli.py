"""Run one corpus operator over a data folder, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import build_session
from orderloom.sources.scratch import scratch_scope

REPORTS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.language_model_scores,
    queries.repeated_line_removal,
    queries.repeated_passage_removal,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write one report and print its row count. Fails rather than overwriting existing output."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope():
        args.report(spark, args.data).write.parquet(args.output)
    print(f"rows={spark.read.parquet(args.output).count()}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the report"
        )
        subparser.set_defaults(report=report)
    return parser
