"""CLI entry point. Prints the command's result and exits with status 1 if validation fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from daybook import commands
from daybook.forecasting.trend import METHODS
from daybook.functions.times import utc_now
from daybook.plans.daily_run import JOB_NAMES, open_warehouse
from daybook.plans.outcome import REFUSED, Outcome
from daybook.queries.catalog import get_all_queries, get_public_functions
from daybook.scratch import temporary_scratch
from daybook.session import build_session
from daybook.sources.inputs import Inputs
from daybook.streaming.standard import STREAMS
from daybook.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output", None)
    with temporary_scratch():
        return _present(command(**_resolve_options(args)), output_path)


def _present(result: DataFrame | Outcome | dict | None, output_path: str | None) -> int:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(
            json.dumps(
                asdict(result) if isinstance(result, Outcome) else result, indent=2
            )
        )
    return 1 if isinstance(result, Outcome) and result.status == REFUSED else 0


def _build_option_specs() -> dict[str, dict[str, Any]]:
    now = utc_now()
    return {
        "warehouse": {"help": "location of the warehouse"},
        "inputs": {"help": "folder of input datasets"},
        "landing": {"help": "the folder in which the files arrive"},
        "run_date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today in UTC",
        },
        "run_ts": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "default: now in UTC",
        },
        "jobs": {
            "nargs": "+",
            "choices": JOB_NAMES,
            "metavar": "JOB",
            "help": "any of %(choices)s",
        },
        "symbols": {
            "help": "a JSON array or comma-separated list; default: the watchlists in --inputs"
        },
        "url": {"help": "address with {symbol}, and {key} if the service wants one"},
        "key_variable": {
            "help": "the executors' environment variable that holds the key"
        },
        "requests_per_second": {"type": float, "help": "default: %(default)s"},
        "lookback_days": {"type": int, "help": "default: %(default)s"},
        "horizon_days": {"type": int, "help": "default: %(default)s"},
        "bars": {
            "type": int,
            "help": "bars to take from each fetch; default: %(default)s",
        },
        "method": {"choices": METHODS, "help": "default: %(default)s"},
        "schema": {"help": "default: %(default)s"},
        "table": {"help": "as schema.table"},
        "sql": {"help": "a Spark SQL query, such as 'TABLE raw.stock_prices'"},
        "model": {"help": "the forecaster's name"},
        "series": {"metavar": "COLUMN"},
        "time": {"metavar": "COLUMN"},
        "target": {"metavar": "COLUMN"},
        "updated_at": {"metavar": "COLUMN", "help": "when a row last changed"},
        "declaration": {"help": "path of the TOML file"},
        "path": {"help": "the export's folder"},
        "primary_key": {"nargs": "+", "metavar": "COLUMN"},
        "distinct_on": {"nargs": "+", "metavar": "COLUMN"},
        "reset": {
            "action": "store_true",
            "help": "empty the table first, losing its older history",
        },
        "latest_wins": {
            "action": "store_true",
            "help": "keep each id's latest delivery instead of refusing",
        },
        "keep_deleted": {
            "action": "store_true",
            "help": "leave keys open that have left the source",
        },
        "streams": {
            "nargs": "+",
            "choices": list(STREAMS),
            "metavar": "STREAM",
            "help": "any of %(choices)s",
        },
        "every": {
            "help": "keep running, with batches this far apart, such as '5 minutes'"
        },
        "query": {
            "choices": list(get_all_queries()),
            "metavar": "NAME",
            "help": "see the queries command",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Daily warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _build_option_specs()
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        _add_options(subparser, command, options)
    return parser


def _add_options(
    parser: argparse.ArgumentParser,
    command: Callable,
    options: dict[str, dict[str, Any]],
) -> None:
    signature = inspect.signature(command)
    for name, parameter in signature.parameters.items():
        option = options[name] | (
            {}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", required="default" not in option, **option
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; default: show the first rows",
        )
    parser.set_defaults(command=command)


def _resolve_options(args: dict[str, Any]) -> dict[str, Any]:
    """Return the arguments with input and warehouse paths resolved to `Inputs` and `Warehouse` objects."""
    resolved = dict(args)
    if folder := args.get("inputs"):
        resolved["inputs"] = Inputs(build_session(), folder)
    if location := args.get("warehouse"):
        inputs = resolved.get("inputs")
        resolved["warehouse"] = (
            open_warehouse(inputs, location)
            if inputs
            else Warehouse(build_session(), location)
        )
    return resolved
