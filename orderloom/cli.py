"""Command-line interface: `python -m orderloom <job> --config <file>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from orderloom.config import Config
from orderloom.jobs import JOBS
from orderloom.operators.places import LocationFilter
from orderloom.session import build_session

log = logging.getLogger(__name__)

LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
NULL_MEMBER = "(null)"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions are logged with their traceback and re-raised."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format=LOG_FORMAT, filename=args.log_file)
    logging.getLogger("orderloom").setLevel(logging.INFO)
    log.info("%s started", args.job)
    try:
        config = _build_config(args)
        result_df = JOBS[args.job](
            build_session(f"orderloom {args.job}"), config, **_get_job_options(args)
        )
        if args.output:
            result_df.write.parquet(args.output)
        elif args.show:
            result_df.show(args.show, truncate=40)
    except Exception:
        log.exception("%s failed", args.job)
        raise
    log.info("%s finished", args.job)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--config", help="the deployment's TOML file")
    source.add_argument(
        "--data", help="a folder of Parquet inputs, for a trial that keeps nothing"
    )
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print; 0 for none"
    )
    parser.add_argument("--log-file", help="log to this file instead of the terminal")
    if job.__module__.startswith("orderloom.streaming"):
        parser.add_argument(
            "--drain", action="store_true", help="stop at the end of the topic"
        )

    for name, parameter in inspect.signature(job).parameters.items():
        if name == "fresh":
            parser.add_argument(
                "--fresh", action="store_true", help="begin with an empty table"
            )
        elif name == "places":
            repeatable = {"action": "append", "type": _parse_member}
            hint = f"may be repeated; {NULL_MEMBER} is the null member"
            parser.add_argument("--city", help=f"keep this city; {hint}", **repeatable)
            parser.add_argument(
                "--state", help=f"keep this state; {hint}", **repeatable
            )
            parser.add_argument(
                "--point",
                nargs=2,
                metavar=("CITY", "STATE"),
                help="keep this place",
                **repeatable,
            )
        elif parameter.annotation is date:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=date.fromisoformat,
                default=parameter.default,
                help="a date; by default %(default)s",
            )


def _parse_member(text: str) -> str | None:
    return None if text == NULL_MEMBER else text


def _build_config(args: argparse.Namespace) -> Config:
    config = Config.load(args.config) if args.config else Config.for_folder(args.data)
    if getattr(args, "drain", False):
        config = replace(config, schedule=replace(config.schedule, drain=True))
    return config


def _get_job_options(args: argparse.Namespace) -> dict:
    parameters = inspect.signature(JOBS[args.job]).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if (
        "places" in parameters
        and (
            location_filter := LocationFilter(args.city, args.state, args.point)
        ).is_set
    ):
        options["places"] = location_filter
    return options
