"""Command-line interface: ``python -m billfold flow | refresh | backfill | query | list``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from types import UnionType
from typing import Any, get_args

import pandas as pd
from pyspark.sql import DataFrame

from billfold.plans.flow import STAGES
from billfold.plans.settings import EXTRACTORS, PARSERS, FlowSettings, run_from_folder
from billfold.queries.catalog import all_queries
from billfold.session import build_session

# Parsers for job parameters passed on the command line, keyed by parameter type.
_OPTION_PARSERS = {
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    match args.command:
        case "flow":
            _run_flow(_build_settings(parser, args), args.every, args.database)
        case "refresh":
            _run_refresh(_build_settings(parser, args), args.stage, args.database)
        case "backfill":
            _run_backfill(_build_settings(parser, args))
        case "query":
            query = all_queries()[args.name]
            _run_query(
                query,
                args.tables,
                _parse_query_parameters(parser, query, args),
                args.save,
            )
        case "list":
            for name, query in all_queries().items():
                print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_flow(
    settings: FlowSettings, trigger_interval: str | None, database: str | None
) -> None:
    spark = build_session()
    flow = run_from_folder(spark, settings, every=trigger_interval)
    if database:
        flow.register(database)
    if trigger_interval:
        spark.streams.awaitAnyTermination()


def _run_refresh(settings: FlowSettings, stage: str, database: str | None) -> None:
    flow = settings.flow(build_session())
    flow.refresh(stage)
    if database:
        flow.register(database)


def _run_backfill(settings: FlowSettings) -> None:
    spark = build_session()
    invoices_df = settings.flow(spark).backfill(settings.scan(spark))
    invoices_df.groupBy("error_message").count().show(truncate=False)


def _run_query(
    query: Callable[..., DataFrame],
    tables_dir: str,
    params: dict[str, Any],
    save_path: str | None,
) -> None:
    result_df = query(build_session(), tables_dir, **params)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


def _parse_query_parameters(
    parser: argparse.ArgumentParser, query: Callable, args: argparse.Namespace
) -> dict[str, Any]:
    accepted_params = dict(list(inspect.signature(query).parameters.items())[2:])
    params = {"output": args.output} if "output" in accepted_params else {}
    for name, raw_value in args.set:
        annotation = (
            accepted_params[name].annotation if name in accepted_params else None
        )
        param_types = (
            get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
        )
        value_parsers = [
            _OPTION_PARSERS[param_type]
            for param_type in param_types
            if param_type in _OPTION_PARSERS
        ]
        if not value_parsers:
            parser.error(f"{args.name} has no parameter {name} that can be set here")
        try:
            params[name] = value_parsers[0](raw_value)
        except ValueError as error:
            parser.error(f"{name}: {error}")
    return params


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_settings(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> FlowSettings:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(FlowSettings)
    }
    overrides["parser_options"] = dict(args.parser_options)
    try:
        return FlowSettings(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument("--root", help="folder that holds CATALOG/SCHEMA/VOLUME")
    settings.add_argument("--catalog")
    settings.add_argument("--schema")
    settings.add_argument("--volume", help=f"by default {FlowSettings.volume}")
    settings.add_argument("--subfolder", help="read only this part of the volume")
    settings.add_argument(
        "--notices",
        help="folder of Parquet rows that name the files, instead of listing the volume",
    )
    settings.add_argument("--output", help="folder for tables and saved progress")
    settings.add_argument(
        "--parser", help=f"{', '.join(PARSERS)} or the URL of a layout model"
    )
    settings.add_argument(
        "--parser-option",
        dest="parser_options",
        **kv_kwargs,
        help="sent to the layout model",
    )
    settings.add_argument(
        "--all-files",
        dest="scans_only",
        action="store_false",
        help="send it more than scans",
    )
    settings.add_argument(
        "--extractor", help=f"{', '.join(EXTRACTORS)} or URL#model of a language model"
    )
    settings.add_argument("--prompt", help="instructions for the language model")
    settings.add_argument(
        "--infer-columns",
        action="store_true",
        help="take the columns from the model's answers",
    )
    settings.add_argument(
        "--map",
        dest="maps",
        action="append",
        help="path of an inferred object to store as a map",
    )
    settings.add_argument(
        "--token-file", help="file on the executors that holds the models' bearer token"
    )
    settings.add_argument(
        "--max-tasks",
        type=int,
        help="most tasks that may call a model at the same time",
    )

    parser = argparse.ArgumentParser(
        prog="billfold", description="Turn invoice files into typed tables."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    flow = commands.add_parser(
        "flow",
        parents=[settings],
        help="stream a volume of files through the six stages",
    )
    flow.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    flow.add_argument(
        "--database", help="register the stage tables in this catalog database"
    )
    refresh = commands.add_parser(
        "refresh", parents=[settings], help="rebuild a stage and those after it"
    )
    refresh.add_argument("stage", choices=STAGES[1:])
    refresh.add_argument(
        "--database",
        help="point the stage tables in this catalog database to the rebuilt ones",
    )
    commands.add_parser(
        "backfill", parents=[settings], help="process a volume of files in one batch"
    )

    query = commands.add_parser(
        "query", help="run a ready-made job over a folder of tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("tables", help="folder of the input tables")
    query.add_argument(
        "--output", help="folder for the tables, models or progress that the job stores"
    )
    query.add_argument(
        "--set", **kv_kwargs, help="a parameter of the job, such as 'lateness=2 hours'"
    )
    query.add_argument(
        "--save",
        help="write the result to this new folder instead of showing its first rows",
    )
    commands.add_parser("list", help="list the ready-made jobs")
    return parser
