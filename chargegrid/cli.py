"""Command-line interface for listing, describing and running named queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql.types import StructType

from chargegrid.jobs.training import TrainingFailed
from chargegrid.plans.catalog import QUERIES
from chargegrid.schemas import TABLES
from chargegrid.session import build_session
from chargegrid.sources.exports import CSV_OPTIONS
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.store import Store


class UsageError(ValueError):
    """Raised when command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargegrid").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as exc:
        parser.error(str(exc))
    except (MissingInput, TrainingFailed) as exc:
        print(f"chargegrid: {exc}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    query = _get_query(options.query)
    print(inspect.getdoc(query), end="\n\n")
    for name, parameter in _get_query_params(query).items():
        is_required = parameter.default is parameter.empty
        print(
            f"  {name} (required)"
            if is_required
            else f"  {name}={_format_value(parameter.default)}"
        )


def _run(options: argparse.Namespace) -> None:
    query = _get_query(options.query)
    spark = build_session(f"chargegrid {options.query}")
    df = query(spark, options.data_dir, **parse_query_params(query, options.settings))
    if options.out:
        df.write.options(**(CSV_OPTIONS if options.format == "csv" else {})).save(
            options.out, options.format
        )
    else:
        df.show(options.rows, truncate=60)


def _superseded(options: argparse.Namespace) -> None:
    store = Store(build_session("chargegrid superseded"), options.store_dir)
    for table in TABLES:
        for path in store.superseded(table):
            print(path)


def _get_query(name: str) -> Callable[..., Any]:
    if name not in QUERIES:
        raise UsageError(f"there is no query {name!r}; see 'chargegrid list'")
    return QUERIES[name]


def parse_query_params(
    query: Callable[..., Any], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for the query, using each parameter's type hint."""
    parameters = _get_query_params(query)
    type_hints = get_type_hints(query)
    kwargs = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in parameters:
            raise UsageError(
                f"cannot set {assignment!r}; the parameters are: {', '.join(parameters) or 'none'}"
            )
        try:
            kwargs[name] = _parse_value(text, type_hints[name])
        except (TypeError, ValueError) as exc:
            raise UsageError(f"cannot set {assignment!r}: {exc}") from exc
    for name, parameter in parameters.items():
        if parameter.default is parameter.empty and name not in kwargs:
            raise UsageError(f"{query.__name__} needs {name}=...")
    return kwargs


def _parse_value(text: str, type_hint: Any) -> Any:
    """Parse a value by type hint: strings as is, datetimes as ISO 8601, schemas as DDL and anything else as JSON."""
    allowed_types = (
        get_args(type_hint) if isinstance(type_hint, UnionType) else (type_hint,)
    )
    if text == "null" and NoneType in allowed_types:
        return None
    if str in allowed_types:
        return text
    if datetime in allowed_types:
        return datetime.fromisoformat(text)
    if StructType in allowed_types:
        return StructType.fromDDL(text)
    value = json.loads(text)
    return (
        allowed_types[0](**value)
        if dataclasses.is_dataclass(allowed_types[0])
        else value
    )


def _get_query_params(query: Callable[..., Any]) -> dict[str, inspect.Parameter]:
    """Return the query's parameters, excluding the leading Spark session and data directory."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _format_value(value: Any) -> str:
    """Serialize a value to the format that :func:`_parse_value` accepts."""
    if isinstance(value, str):
        return value
    if isinstance(value, datetime):
        return value.isoformat()
    if isinstance(value, StructType):
        return value.simpleString()
    return json.dumps(
        dataclasses.asdict(value) if dataclasses.is_dataclass(value) else value,
        ensure_ascii=False,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargegrid", description="Spark jobs for planning EV charging networks."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "name every query")
    add_command(
        "describe", _describe, "show a query's purpose and parameters"
    ).add_argument("query")
    add_command(
        "superseded", _superseded, "list the folders of a store's replaced versions"
    ).add_argument("store_dir")
    run_parser = add_command("run", _run, "run a query")
    run_parser.add_argument("query")
    run_parser.add_argument("data_dir", help="a folder of feeds, or a store")
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the query's parameters"
    )
    run_parser.add_argument(
        "--out",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="the format of --out",
    )
    run_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to show"
    )
    return parser
