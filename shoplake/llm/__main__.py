"""Run one corpus operator with its production settings, and store the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from shoplake.llm import queries
from shoplake.session import build_session
from shoplake.sources.scratch import working_tables

JOBS = {
    "score": queries.language_model_scores,
    "toxicity": queries.toxicity_scores,
    "quality-rules": queries.quality_verdicts,
    "quality-grades": queries.quality_grades,
    "near-duplicates": queries.near_duplicates,
    "repeated-passages": queries.repeated_passages,
    "contamination": queries.benchmark_contamination,
    "count-tokens": queries.token_counts,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m shoplake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "data_dir", help="folder with documents.parquet and the other tables"
        )
        job_parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"shoplake.llm {args.job}")
    with working_tables(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
