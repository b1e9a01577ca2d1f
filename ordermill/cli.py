"""Run any job from the command line: ``python -m ordermill JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from ordermill import registry
from ordermill.session import build_session


def _parse_date_arg(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


_PARSERS: dict[object, Callable] = {
    date: _parse_date_arg,
    date | None: _parse_date_arg,
    int: int,
    float: float,
}

_OPTION_HELP = {
    "as_of": "day on which customers are judged, or 'today'",
    "batches": "number of batches in which the waiting input is worked off",
    "context": "add the columns that help to correct a line",
    "cutoff": "first day that the model must not see",
    "database": "catalog database for tables and views",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "max_edits": "greatest edit distance that counts as a misspelling",
    "months": "length of the window",
    "output_dir": "folder for stored tables; by default a new one under spark.checkpoint.dir",
    "resume": "finish the last run, keeping the staging stages that it completed",
    "rule": "id of the only money rule to apply",
    "seed": "seed of the random choices",
    "since": "skip loads from before this UTC day, which earlier runs have applied",
    "start": "first day of the forecast",
    "step": "number of the stage to build",
    "stop_in_step": "number of the stage at which the first run is stopped",
    "stored": "check the tables stored in the folder, which is a warehouse, instead of feeds",
    "top": "customers to list per country",
    "user": "id of the only customer to show",
}


def _add_job_options(
    parser: argparse.ArgumentParser, job: registry.Job, option_help: Mapping[str, str]
) -> None:
    """Add a CLI option for each job parameter after the session and the data directory."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = option_help[parameter.name]
        arg_type = _PARSERS.get(parameter.annotation, str)
        default = parameter.default
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True, help=help_text)
        else:
            full_help = (
                help_text if default is None else f"{help_text} (default: {default})"
            )
            parser.add_argument(flag, type=arg_type, default=default, help=full_help)


def add_job_subcommands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, registry.Job],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Add a subcommand to ``parser`` for each job, using the job's docstring as its help text."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job, option_help)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        subparser.add_argument(
            "--master", help="Spark master, when not using spark-submit"
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order and customer analytics."
    )
    return add_job_subcommands(parser, registry.jobs(), _OPTION_HELP)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job, save_path, num_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows)
