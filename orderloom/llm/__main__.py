"""Command-line interface: `python -m orderloom.llm <job> --data <folder> --output <folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            doc = inspect.getdoc(job)
            job_parser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            job_parser.add_argument(
                "--data", required=True, help="the folder of the corpus's tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
    args = parser.parse_args(argv)
    spark = build_session(f"orderloom {args.job}")
    getattr(queries, args.job)(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
