"""Command-line interface with one subcommand per job, each operating on a warehouse directory."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from kilocast.models.settings import (
    ABSOLUTE,
    DEFAULT_ROUNDS,
    SQUARED,
    Grid,
    parameter_grid,
    short_grid,
)
from kilocast.models.tuning import ranking_table
from kilocast.operators.alerts import ALERT_MODEL, ALERT_QUANTILE
from kilocast.operators.splits import (
    fleet_time_split,
    train_test_split,
    with_eval_fold,
    with_fleet_eval_fold,
)
from kilocast.plans import (
    build,
    end_to_end,
    load,
    publish,
    refresh,
    reports,
    study,
    train,
)
from kilocast.schemas import READING_UPDATES_SCHEMA, RECEIVED_READINGS_SCHEMA
from kilocast.session import build_session
from kilocast.sources.warehouse import Warehouse

Tables = Mapping[str, DataFrame]

_SPLIT_STRATEGIES = {
    "meter": (train_test_split, with_eval_fold),
    "fleet": (fleet_time_split, with_fleet_eval_fold),
}


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the readings table from the loggers' text files."""
    load.load_meter_files(warehouse, options.source, options.meter_id)


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the readings table from a Parquet table."""
    warehouse.readings.replace(
        warehouse.spark.read.schema(RECEIVED_READINGS_SCHEMA).parquet(options.source)
    )


def _profile(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Check the readings for duplicates, gaps and missing values."""
    return reports.build_profile_report(warehouse, warehouse.readings.read())


def _build(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Rebuild the hourly and feature tables, and clear the prediction store."""
    build.build_forecast_tables(warehouse, warehouse.readings.read())
    return {"tables": build.table_summary(warehouse.spark)}


def _update(warehouse: Warehouse, options: Namespace) -> None:
    """Apply a Parquet table of late and corrected readings to the readings, hourly and feature tables."""
    refresh.apply_updates(
        warehouse,
        warehouse.spark.read.schema(READING_UPDATES_SCHEMA).parquet(options.source),
    )


def _baselines(warehouse: Warehouse, _options: Namespace) -> None:
    """Publish the two naive baseline forecasts as new versions."""
    publish.publish_baselines(warehouse, warehouse.hourly.read())


def _build_param_grid(loss: str, options: Namespace) -> Grid:
    return (short_grid if options.short_grid else parameter_grid)(
        loss, options.search_trees or options.trees
    )


def _train(warehouse: Warehouse, options: Namespace) -> Tables:
    """Train, tune and save a gradient-boosted forecaster, and store its forecasts."""
    grid = _build_param_grid(options.loss, options)
    split_fn, assign_folds = _SPLIT_STRATEGIES[options.split]
    split = split_fn(warehouse.features.read())
    run = train.train_forecaster(
        warehouse, split, options.loss, options.trees, grid, assign_folds=assign_folds
    )
    return {"best_settings": ranking_table(warehouse.spark, run.best_trials)}


def _study(warehouse: Warehouse, options: Namespace) -> Tables:
    """Fit, store and rank all six forecasters, and report alerts. Reuse a run id to resume."""
    grids = {loss: _build_param_grid(loss, options) for loss in (SQUARED, ABSOLUTE)}
    return {
        "study": study.run_study(
            warehouse, warehouse.readings.read(), options.run_id, options.trees, grids
        )
    }


def _forecast(warehouse: Warehouse, options: Namespace) -> Tables:
    """Forecast every meter's next hour with a saved model."""
    return {"next_hour": train.forecast_next_hour(warehouse, options.model)}


def _errors(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Rank the stored models by test error."""
    return reports.build_error_report(
        warehouse, warehouse.predictions.read_latest(), warehouse.hourly.read()
    )


def _alerts(warehouse: Warehouse, options: Namespace) -> Tables:
    """Report which past hours would have raised an alert."""
    inputs = warehouse.predictions.read_latest(), warehouse.hourly.read()
    return reports.build_alert_report(
        warehouse, *inputs, options.model, options.quantile
    )


def _run(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run the full pipeline from text files to the alert report. Reuse a run id to resume."""
    return {
        "meters": end_to_end.files_to_alert_report(
            warehouse, options.source, options.run_id, options.meter_id
        )
    }


def _sql(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run a SELECT statement against the warehouse's tables and views."""
    build.register_warehouse(warehouse)
    return {
        "result": build.run_select(
            warehouse.spark, options.statement, options.parameters
        )
    }


def _compact(warehouse: Warehouse, _options: Namespace) -> None:
    """Compact upserts into the base tables, and list the superseded directories."""
    for table in (warehouse.readings, warehouse.hourly, warehouse.features):
        table.compact()
    for path in warehouse.superseded_paths():
        print(path)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {"help": "the file or folder to read"},
    "statement": {"help": "a SELECT statement, with :name for each parameter"},
    "--parameters": {
        "type": json.loads,
        "help": "the statement's parameters as a JSON object",
    },
    "--meter-id": {
        "type": int,
        "help": "the meter of files that don't lie in meter_id=<id> folders",
    },
    "--run-id": {"required": True, "help": "names this run, so that it can be resumed"},
    "--loss": {"choices": [SQUARED, ABSOLUTE], "default": ABSOLUTE},
    "--trees": {
        "type": int,
        "default": DEFAULT_ROUNDS,
        "help": "the most trees of a fit (default %(default)s)",
    },
    "--search-trees": {
        "type": int,
        "help": "the most trees of a searched fit, if fewer",
    },
    "--short-grid": {"action": "store_true", "help": "search 6 settings instead of 48"},
    "--split": {
        "choices": list(_SPLIT_STRATEGIES),
        "default": "meter",
        "help": "cut time per meter, or once for the fleet",
    },
    "--model": {
        "default": ALERT_MODEL,
        "help": "the model's name (default %(default)s)",
    },
    "--quantile": {
        "type": float,
        "default": ALERT_QUANTILE,
        "help": "of train errors (default %(default)s)",
    },
}

_COMMANDS: dict[
    str, tuple[Callable[[Warehouse, Namespace], Tables | None], list[str]]
] = {
    "load": (_load, ["source", "--meter-id"]),
    "import": (_import, ["source"]),
    "profile": (_profile, []),
    "build": (_build, []),
    "update": (_update, ["source"]),
    "baselines": (_baselines, []),
    "train": (
        _train,
        ["--loss", "--trees", "--search-trees", "--short-grid", "--split"],
    ),
    "study": (_study, ["--run-id", "--trees", "--search-trees", "--short-grid"]),
    "forecast": (_forecast, ["--model"]),
    "errors": (_errors, []),
    "alerts": (_alerts, ["--model", "--quantile"]),
    "run": (_run, ["source", "--run-id", "--meter-id"]),
    "sql": (_sql, ["statement", "--parameters"]),
    "compact": (_compact, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kilocast", description="Forecast meter load and backtest alerts."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless the launcher sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print of each result",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of each result table."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kilocast").setLevel(logging.INFO)
    results = options.job(
        Warehouse(build_session(options.master), options.warehouse), options
    )
    for name, df in (results or {}).items():
        print(name)
        df.show(options.show, truncate=False)
