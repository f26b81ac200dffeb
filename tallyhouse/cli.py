"""CLI entry point. Run with ``python -m tallyhouse COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Literal, get_args, get_origin

from tallyhouse.commands import COMMANDS, discover_queries
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.runtime.scratch import scratch_scope
from tallyhouse.runtime.session import build_session

SHOWN_ROWS, SHOWN_WIDTH = 40, 60

OPTION_HELP = {
    "feeds": "folder with customers_raw.csv, products_raw.csv and sales_raw.csv, each a file or a folder",
    "staging": "data folder with staged_customers, staged_products and staged_sales",
    "documents": "JSON file or folder; each file holds one array of documents",
    "data": "data folder: a store, or Parquet tables named <table>.parquet",
    "inbox": "folder into which Parquet files arrive",
    "store": "folder of the store",
    "reports": "folder of the store that the reports go to",
    "free_form_dates": "also read dates with month names, times of day or two-digit years",
    "category_aliases": "rename a category, as OLD=NEW with OLD in any case; may be repeated",
    "more_sales": "a further sales table of the data folder, which follows sales_raw; may be repeated",
    "target": "a new folder for the stores of this run",
    "export": "a new folder to export the catalog to, as JSON",
    "keep_rejects": "publish the dropped sales rows next to the report",
    "one_record_per_line": "promise that no field holds a line break, so that large files can be split",
    "json_lines": "each line holds one document, so that large files can be split",
    "strict": "refuse incomplete sales and over-long texts instead of loading around them",
    "before": "hold back the batches from this day on, given as YYYY-MM-DD",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its full result to ``--output`` if given, otherwise show the first rows."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    if command is None:
        for name, function in discover_queries().items():
            print(f"{name:<30} {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {command.__name__}")
    try:
        with scratch_scope(spark):
            result = command(spark, **_build_kwargs(command, options))
            if output:
                result.write.parquet(output)
            elif result is not None:
                result.show(SHOWN_ROWS, SHOWN_WIDTH)
    except (
        ConstraintViolation,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as error:
        sys.exit(f"tallyhouse: {error}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail data jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        signature = inspect.signature(command)
        subparser = subcommands.add_parser(
            _to_kebab_case(command.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in _iter_options(command):
            _add_argument(subparser, parameter)
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output", help="a new folder to write the result to, as Parquet"
            )
    subcommands.add_parser("list-queries", help="Show the named queries.").set_defaults(
        command=None
    )
    return parser


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _iter_options(command: Callable) -> Iterator[inspect.Parameter]:
    """Yield a command's parameters, expanding each config dataclass into one option per field."""
    for parameter in _get_parameters(command):
        if is_dataclass(parameter.annotation):
            yield from (
                field.replace(kind=field.KEYWORD_ONLY)
                for field in _get_parameters(parameter.annotation)
            )
        else:
            yield parameter


def _build_kwargs(
    function: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    hints = {
        parameter.name: parameter.annotation for parameter in _get_parameters(function)
    }
    return {
        name: (
            hint(**_build_kwargs(hint, options))
            if is_dataclass(hint)
            else options[name]
        )
        for name, hint in hints.items()
    }


class _AddPair(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        key, separator, value = values.partition("=")
        if not separator:
            parser.error(f"{option_string} takes OLD=NEW")
        setattr(namespace, self.dest, {**getattr(namespace, self.dest), key: value})


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    option = f"--{_to_kebab_case(parameter.name)}"
    help_text = OPTION_HELP.get(parameter.name)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(
            parameter.name,
            choices=get_args(hint) if get_origin(hint) is Literal else None,
        )
    elif get_origin(hint) is Mapping:
        parser.add_argument(option, action=_AddPair, default={}, help=help_text)
    elif get_origin(hint) is Sequence:
        parser.add_argument(option, action="append", default=[], help=help_text)
    elif hint is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        value_type, *_ = get_args(hint) or (hint,)
        convert = date.fromisoformat if value_type is date else value_type
        if parameter.default is parameter.empty:
            parser.add_argument(option, type=convert, required=True, help=help_text)
        else:
            parser.add_argument(
                option,
                type=convert,
                default=parameter.default,
                help=help_text or "default: %(default)s",
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
