"""Run a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from coverline.jobs import all_jobs
from coverline.runtime import build_session
from coverline.settings import Settings


def settings_file(path: str) -> Settings:
    """Load settings from a JSON file."""
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps each supported job parameter to its CLI flag and argparse options.
OPTIONS = {
    "input_dir": ("--input", dict(required=True, help="folder of the input tables")),
    "store_dir": (
        "--store",
        dict(help="folder of the stored tables; a scratch folder if omitted"),
    ),
    "settings": (
        "--settings",
        dict(type=settings_file, help="JSON file of changed settings"),
    ),
    "sports": (
        "--sport",
        dict(action="append", help="a sport to work on; may be repeated"),
    ),
    "query": ("--query", dict(help="SQL text or the name of a query")),
    "version": ("--version", dict(help="exactly this published version, or 'latest'")),
    "as_of": (
        "--as-of",
        dict(type=datetime.fromisoformat, help="ISO time; UTC without a zone"),
    ),
    "model_version": (
        "--model-version",
        dict(help="the saved model to use, or 'serving'"),
    ),
    "new_model_version": (
        "--new-model-version",
        dict(help="the name of the retrained model"),
    ),
    "holdout_season": (
        "--holdout-season",
        dict(type=int, help="the season to compare on"),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="coverline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag, kwargs = OPTIONS[parameter]
            subparser.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **kwargs
            )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; shown if omitted"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and write or show its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coverline").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)
