"""Command-line interface: ``python -m patchloom <job> --input <data folder> [--output <folder>] [options]``.

Each function in the catalog becomes a subcommand whose options are derived from the function's signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date, datetime

from patchloom.catalog import LOOKUPS, QUERIES
from patchloom.plans.report import MATCH_RULES
from patchloom.session import get_session
from patchloom.sources.landing import MissingMonthError
from patchloom.sources.month_folders import CSV, JSON_LINES, PARQUET

_FORMATS = {"parquet": PARQUET, "csv": CSV, "json": JSON_LINES}

_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "date of the run (default: today)",
    },
    "family": {"help": "product family, compared exactly (default: %(default)s)"},
    "window": {
        "type": int,
        "nargs": 2,
        "metavar": ("START", "STOP"),
        "help": "positions of the entries to use",
    },
    "match": {
        "choices": MATCH_RULES,
        "help": "what threats and fixes must share with a score (default: %(default)s)",
    },
    "dedupe": {
        "action": argparse.BooleanOptionalAction,
        "help": "count identical remediations once",
    },
    "infer_columns": {
        "action": "store_true",
        "help": "keep the fields that publishers added, as further columns",
    },
    "months_per_step": {
        "type": int,
        "help": "months written between records of progress (default: %(default)s)",
    },
    "cutoffs": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "instants that cut the archive into loads",
    },
    "batch_bytes": {
        "type": int,
        "help": "input per micro-batch (default: %(default)s)",
    },
    "interval": {
        "help": "keep running and look for new files this often, like '1 minute' (default: catch up, stop)"
    },
    "grid": {
        "type": int,
        "nargs": 2,
        "metavar": ("REQUESTS", "COPIES"),
        "help": "shares that a month is split into",
    },
    "parts": {
        "type": int,
        "help": "hash parts of the stored history, fixed by the first start (default: %(default)s)",
    },
    "append": {
        "action": "store_true",
        "help": "add to the store that the output folder already holds",
    },
    "terms": {"nargs": "+", "help": "words to search for"},
    "count": {"type": int, "help": "products per month (default: %(default)s)"},
    "size": {
        "type": int,
        "help": "entries per month and severity (default: %(default)s)",
    },
    "seed": {"type": int, "help": "which sample to draw (default: %(default)s)"},
    "topics": {"type": int, "help": "number of themes (default: %(default)s)"},
    "doc_ids": {
        "type": int,
        "nargs": "+",
        "help": "the bulletins to restore (default: all)",
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "an instant, in UTC if it names no zone (default: now)",
    },
}


def _get_option_defaults(query: Callable) -> dict[str, object]:
    """Return a query's option defaults, expanding dataclass parameters such as ``settings`` into their fields."""
    defaults = {}
    for name, parameter in inspect.signature(query).parameters.items():
        if is_dataclass(parameter.default):
            defaults |= asdict(parameter.default)
        elif name in _OPTIONS:
            defaults[name] = parameter.default
    return defaults


def _build_query_kwargs(
    query: Callable, options: dict[str, object]
) -> dict[str, object]:
    kwargs = {}
    for name, parameter in inspect.signature(query).parameters.items():
        if is_dataclass(parameter.default):
            kwargs[name] = replace(
                parameter.default,
                **{field: options[field] for field in asdict(parameter.default)},
            )
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per catalog entry."""
    parser = argparse.ArgumentParser(
        prog="patchloom", description="Reports and analyses of security bulletins."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for query in (*QUERIES, *LOOKUPS):
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        writes_output = "output_dir" in inspect.signature(query).parameters
        output_help = (
            "folder for the job's output"
            if writes_output
            else "new folder for the result (default: show some rows)"
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=writes_output, help=output_help
        )
        if not writes_output:
            subparser.add_argument(
                "--format",
                choices=_FORMATS,
                default="parquet",
                help="format of the result",
            )
        for name, default in _get_option_defaults(query).items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the session configured by ``spark-submit``, or a local one, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("patchloom")
    logger.setLevel(logging.INFO)
    spark = get_session(f"patchloom {args.query.__name__}")
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    kwargs = _build_query_kwargs(args.query, options)
    try:
        result = args.query(spark, **kwargs)
    except MissingMonthError as error:
        logger.error("%s", error)
        return 1
    if not args.output_dir:
        result.show(truncate=60)
    elif "output_dir" not in kwargs:
        _FORMATS[args.format].writer(result).save(args.output_dir)
    return 0
