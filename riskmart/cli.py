"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators.classifiers import MONTHLY_SEARCHES, WIDE_SEARCHES
from riskmart.operators.features import DATASET_END, StoreSettings
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition
from riskmart.periods import ModelCalendar, as_date, as_month
from riskmart.plans import (
    backtest,
    gold,
    inference,
    loading,
    monitoring,
    monthly,
    selection,
    training,
)
from riskmart.queries import audits, exploration, modelling, scores, stores, streams
from riskmart.queries import monitoring as monitoring_queries
from riskmart.session import build_session
from riskmart.sources.extracts import READERS, read_extracts, require_well_formed
from riskmart.sources.mart import Mart
from riskmart.sources.model_bank import ModelBank
from riskmart.streaming import scores as score_streams
from riskmart.streaming import stores as store_streams
from riskmart.streaming.files import read_stream

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        stores,
        audits,
        exploration,
        modelling,
        scores,
        monitoring_queries,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    "--mart": {"required": True, "help": "root folder of the stored tables and models"},
    "--data": {"required": True, "help": "folder of delivered tables"},
    "--format": {
        "choices": list(READERS),
        "default": "parquet",
        "help": "file format of the delivered tables",
    },
    "--run-date": {
        "type": as_date,
        "default": monthly.DEFAULT_RUN_DATE,
        "help": "yyyy-MM-dd (default: %(default)s)",
    },
    "--first-month": {"type": as_month, "required": True, "help": "yyyy-MM-01"},
    "--last-month": {
        "type": as_month,
        "required": True,
        "help": "yyyy-MM-01, included",
    },
    "--required-share": {
        "type": float,
        "default": 0.95,
        "help": "share of months that must succeed",
    },
    "--dpd-cutoff": {
        "type": int,
        "default": STANDARD_LABEL.dpd_cutoff,
        "help": "days past due that make a default",
    },
    "--mob-cutoff": {
        "type": int,
        "default": STANDARD_LABEL.mob_cutoff,
        "help": "month on book that is labelled",
    },
    "--dataset-end": {
        "type": as_date,
        "default": DATASET_END,
        "help": "last day on which labels are observed",
    },
    "--point-in-time-clicks": {
        "action": "store_true",
        "help": "average only activity before each application",
    },
    "--drop-personal-data": {
        "action": "store_true",
        "help": "keep name and identity number out of the gold stores",
    },
    "--model": {"help": "model name (default: the boosted model of the run date)"},
    "--scorecards": {"help": "folder with a model_bank.parquet of hand-set models"},
    "--wide": {
        "action": "store_true",
        "help": "try 50 settings of each ensemble on five folds, not two on two",
    },
    "--redo": {
        "action": "store_true",
        "help": "also score months that are already finished",
    },
    "--every": {
        "help": "run a batch at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all that have arrived)",
    },
    "--output": {
        "help": "write the result here as Parquet instead of showing it; the path must be new"
    },
    "stream": {
        "choices": ["labels", "clicks", "applications", "scores", "score-drift"]
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_SOURCE_OPTIONS = ("--mart", "--data", "--format")
_MONTH_RANGE_OPTIONS = ("--first-month", "--last-month")
_LABEL_OPTIONS = ("--dpd-cutoff", "--mob-cutoff")
_STORE_OPTIONS = (
    *_LABEL_OPTIONS,
    "--dataset-end",
    "--point-in-time-clicks",
    "--drop-personal-data",
)
_MODEL_OPTIONS = ("--model", "--scorecards")


def _is_ready(mart: Mart, given: Arguments, report: DataFrame) -> bool:
    return "ready" not in report.columns or report.filter("NOT ready").isEmpty()


def _no_step_failed(mart: Mart, given: Arguments, report: DataFrame) -> bool:
    return not monitoring.get_failed_steps(mart, given.run_date)


class Command(NamedTuple):
    """A subcommand's handler, option names and success check."""

    run: Callable[[Mart, Arguments], DataFrame | None]
    options: Sequence[str]
    succeeded: Callable[[Mart, Arguments, DataFrame], bool]


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: str, succeeded: Callable = _is_ready) -> Callable:
    """Register a function as a subcommand; its docstring is the help text."""

    def register(handler: Callable[[Mart, Arguments], DataFrame | None]):
        COMMANDS[name] = Command(handler, (*options, "--output"), succeeded)
        return handler

    return register


def _load_extracts(mart: Mart, given: Arguments) -> dict[str, DataFrame]:
    return read_extracts(mart.spark, given.data, given.format)


def _read_source_table(mart: Mart, given: Arguments, table_name: str) -> DataFrame:
    return require_well_formed(
        READERS[given.format](mart.spark, given.data, table_name)
    )


def _get_label_definition(given: Arguments) -> LabelDefinition:
    return LabelDefinition(given.dpd_cutoff, given.mob_cutoff)


def _settings(given: Arguments) -> StoreSettings:
    return StoreSettings(
        _get_label_definition(given),
        given.dataset_end,
        given.point_in_time_clicks,
        not given.drop_personal_data,
    )


def _load_model_bank(mart: Mart, given: Arguments) -> ModelBank:
    return ModelBank(
        mart,
        (
            READERS["parquet"](mart.spark, given.scorecards, "model_bank")
            if given.scorecards
            else None
        ),
    )


def _resolve_model_name(given: Arguments) -> str:
    return given.model or ModelCalendar(given.run_date).version("gbt")


@command("load-month", *_SOURCE_OPTIONS, "--run-date", *_STORE_OPTIONS)
def _load_month(mart: Mart, given: Arguments) -> DataFrame:
    """Load one month into bronze and silver, then rebuild the gold stores."""
    return monthly.data_run(
        mart, _load_extracts(mart, given), given.run_date, _settings(given)
    )


@command("backfill", *_SOURCE_OPTIONS, *_MONTH_RANGE_OPTIONS, "--required-share")
def _backfill(mart: Mart, given: Arguments) -> DataFrame:
    """Backfill bronze and silver for the incomplete months in a range."""
    return loading.backfill(
        mart,
        _load_extracts(mart, given),
        given.first_month,
        given.last_month,
        given.required_share,
    )


@command("coverage", "--mart", *_MONTH_RANGE_OPTIONS)
def _coverage(mart: Mart, given: Arguments) -> DataFrame:
    """Check which months are present in bronze and silver."""
    return loading.verify_coverage(mart, given.first_month, given.last_month)


@command("reload-ledger", *_SOURCE_OPTIONS)
def _reload_ledger(mart: Mart, given: Arguments) -> DataFrame:
    """Overwrite the ledger months present in ledger_resend."""
    return loading.reload_ledger(mart, _read_source_table(mart, given, "ledger_resend"))


@command("refresh-labels", *_SOURCE_OPTIONS, *_LABEL_OPTIONS)
def _refresh_labels(mart: Mart, given: Arguments) -> DataFrame:
    """Merge ledger_resend into the loan labels and list the changes."""
    return gold.refresh_labels(
        mart,
        _read_source_table(mart, given, "ledger_resend"),
        _get_label_definition(given),
    )


@command("upsert-profiles", *_SOURCE_OPTIONS)
def _upsert_profiles(mart: Mart, given: Arguments) -> None:
    """Upsert customer_attributes into the current profiles table."""
    gold.upsert_profiles(mart, _read_source_table(mart, given, catalog.ATTRIBUTES))


@command("train", "--mart", "--run-date", "--wide")
def _train(mart: Mart, given: Arguments) -> DataFrame:
    """Train, evaluate and register three models on the combined store."""
    searches = WIDE_SEARCHES if given.wide else MONTHLY_SEARCHES
    return training.train_models(
        mart, mart.combined_store.read(), given.run_date, searches
    )


@command("select-model", "--mart", "--run-date")
def _select_model(mart: Mart, given: Arguments) -> DataFrame:
    """Tune three model families with a wide search on a random split, evaluate the best of each and recommend one."""
    return selection.select_model(mart, mart.combined_store.read(), given.run_date)


@command("evaluate-models", "--mart", "--run-date")
def _evaluate_models(mart: Mart, given: Arguments) -> DataFrame:
    """Show AUC, F1, precision, lift and stability for the models registered for the run date."""
    return training.evaluate_registered(ModelBank(mart), given.run_date)


@command("backtest", "--mart", "--run-date", "--scorecards", *_STORE_OPTIONS)
def _backtest(mart: Mart, given: Arguments) -> DataFrame:
    """Score historical applicants with every saved model and evaluate the predictions against their labels."""
    return backtest.backtest(
        _load_model_bank(mart, given),
        gold.stored_silver(mart),
        given.run_date,
        _settings(given),
    )


@command("explain", "--mart", "--run-date", "--model")
def _explain(mart: Mart, given: Arguments) -> DataFrame:
    """Save the feature contributions to a boosted model's scores for the run date."""
    return inference.explain_run(
        ModelBank(mart), _resolve_model_name(given), given.run_date
    )


@command("compare-models", "--mart", "--run-date")
def _compare_models(mart: Mart, given: Arguments) -> DataFrame:
    """Compare the models registered for the run date and recommend one."""
    return training.compare_registered(ModelBank(mart), given.run_date)


@command("score", "--mart", "--run-date", *_MODEL_OPTIONS)
def _score(mart: Mart, given: Arguments) -> DataFrame:
    """Score a model's training period and the run date."""
    return inference.score_run(
        _load_model_bank(mart, given), _resolve_model_name(given), given.run_date
    )


@command(
    "score-backfill",
    "--mart",
    "--run-date",
    *_MODEL_OPTIONS,
    *_MONTH_RANGE_OPTIONS,
    "--redo",
)
def _score_backfill(mart: Mart, given: Arguments) -> DataFrame:
    """Score every month whose labels have matured by the last month."""
    model_bank = _load_model_bank(mart, given)
    model_name = _resolve_model_name(given)
    return inference.backfill_scores(
        model_bank, model_name, given.first_month, given.last_month, redo=given.redo
    )


@command("check-drift", "--mart", "--run-date")
def _check_drift(mart: Mart, given: Arguments) -> DataFrame:
    """Compute and save feature and label drift metrics."""
    return monitoring.check_drift(
        mart, given.run_date, monitoring.load_monitoring_sets(mart, given.run_date)
    )


@command("monitor", "--mart", "--run-date", "--model", succeeded=_no_step_failed)
def _monitor(mart: Mart, given: Arguments) -> DataFrame:
    """Save all monitoring reports and run the six test suites."""
    model_name = _resolve_model_name(given)
    datasets = monitoring.load_monitoring_sets(mart, given.run_date, thorough=True)
    predictions = inference.stored_predictions(mart, model_name, given.run_date)
    return monitoring.monitor(mart, given.run_date, datasets, predictions, model_name)


@command("run", *_SOURCE_OPTIONS, "--run-date", *_STORE_OPTIONS)
def _run(mart: Mart, given: Arguments) -> DataFrame:
    """Run the full monthly pipeline: load, build the stores, train, score and check drift."""
    return monthly.model_run(
        mart, _load_extracts(mart, given), given.run_date, _settings(given)
    )


@command("catch-up", *_SOURCE_OPTIONS, *_MONTH_RANGE_OPTIONS, *_STORE_OPTIONS)
def _catch_up(mart: Mart, given: Arguments) -> DataFrame:
    """Run the monthly pipeline for the incomplete months in a range."""
    return monthly.catch_up(
        mart,
        _load_extracts(mart, given),
        given.first_month,
        given.last_month,
        _settings(given),
    )


@command(
    "stream",
    "stream",
    "--mart",
    "--data",
    "--run-date",
    *_MODEL_OPTIONS,
    *_LABEL_OPTIONS,
    "--every",
    "--files-per-batch",
)
def _stream(mart: Mart, given: Arguments) -> None:
    """Update a table incrementally as Parquet files arrive."""

    def read_source_stream(table_name: str) -> DataFrame:
        return read_stream(mart.spark, given.data, table_name, given.files_per_batch)

    match given.stream:
        case "labels":
            query = store_streams.stream_labels(
                mart,
                read_source_stream(catalog.LEDGER),
                _get_label_definition(given),
                given.every,
            )
        case "clicks":
            clicks_df = read_source_stream(catalog.CLICKSTREAM)
            ledger_df = mart.silver(catalog.LEDGER).read()
            query = store_streams.stream_preloan_clicks(
                mart, clicks_df, ledger_df, every=given.every
            )
        case "applications":
            attributes_df = read_source_stream(catalog.ATTRIBUTES)
            financials_df = read_source_stream(catalog.FINANCIALS)
            query = store_streams.stream_applications(
                mart, attributes_df, financials_df, given.every
            )
        case "scores":
            model = _load_model_bank(mart, given).load(_resolve_model_name(given))
            query = score_streams.stream_scores(
                mart, read_source_stream("feature_archive"), model, given.every
            )
        case _:
            current_df = read_source_stream("model_scores").filter(
                F.col("data_type") == "current"
            )
            reference_df = mart.predictions.read_or_empty().filter(
                F.col("data_type") == "training"
            )
            query = score_streams.stream_score_drift(
                mart, current_df, reference_df, every=given.every
            )
    query.awaitTermination()


@command("query", "query", "--data")
def _query(mart: Mart, given: Arguments) -> DataFrame:
    """Run a predefined query on a directory of source tables."""
    return QUERIES[given.query](mart.spark, given.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskmart",
        description="Credit-risk tables, models and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options, _) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if the data is not ``ready`` or the job continued past a failed step."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    spark = build_session(f"riskmart {args.command}")
    mart = Mart(spark, args.mart.rstrip("/")) if "mart" in args else Mart.scratch(spark)
    result = COMMANDS[args.command].run(mart, args)
    if result is None:
        return 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)
    return 0 if COMMANDS[args.command].succeeded(mart, args, result) else 1
