"""Command-line interface with one subcommand per job."""

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallycast.jobs import exploration, forests, ingest, monitoring, selection
from tallycast.jobs.serving import (
    RESPONSE_FIELDS,
    MEASURES,
    MODEL_VERSION,
    ForecastService,
)
from tallycast.models.base import HORIZON
from tallycast.operators.backtest import backtest
from tallycast.operators.lines import MODELLING_FIELDS, with_date
from tallycast.operators.logs import first_entries
from tallycast.operators.series import aggregate_daily_totals
from tallycast.placement import scratch_scope
from tallycast.session import build_session
from tallycast.sources.invoice_files import audit, read_json_lines
from tallycast.sources.json_arrays import JsonFolder
from tallycast.sources.log_files import read_log_lines
from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.totals import InvoiceFolderWatcher
from tallycast.workspace import Workspace

Job = Callable[[Workspace, argparse.Namespace], DataFrame]

_FORECASTERS = {forecaster.name: forecaster for forecaster in selection.CANDIDATES}

_OPTIONS = {
    "folder": {"help": "folder to read"},
    "name": {
        "help": "module and function in tallycast.plans, such as reports.monthly_revenue"
    },
    "kind": {"choices": ["train", "predict"]},
    "log": {"help": "path of the log within the folder"},
    "batches": {
        "help": "Parquet table of invoice lines with batch_id, line_no and exported_at"
    },
    "requests": {"help": "Parquet table of requests"},
    "country": {"help": "a country, or 'all'"},
    "series": {"help": "'all', or a top country in lower case with underscores"},
    **{
        part: {"help": f"the {part} of the first day to predict"}
        for part in ("year", "month", "day")
    },
    "own_log": {
        "help": "name of a log of this workspace, such as predict-2025-04 or train-test"
    },
    "--date": {"help": "last day of history to use (default: the store's last day)"},
    "--invoices": {"help": "folder of JSON invoice files"},
    "--json-lines": {
        "help": "files with one JSON record per line, instead of --invoices"
    },
    "--lines": {"help": "Parquet table of invoice lines, instead of --invoices"},
    "--model": {"choices": _FORECASTERS, "default": "boosted"},
    "--measure": {"choices": MEASURES, "default": "price", "help": "what to forecast"},
    "--horizon": {"type": int, "default": HORIZON, "help": "how many days to forecast"},
    "--version": {"help": "version under which models are saved and found"},
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--append": {
        "action": "store_true",
        "help": "add the invoices instead of making them the history",
    },
    "--reset": {
        "action": "store_true",
        "help": "also drop all that was appended, merged or watched",
    },
    "--by-position": {
        "action": "store_true",
        "help": "match the columns of invoices*.json by position, not by name",
    },
    "--refresh": {"action": "store_true", "help": "rebuild the series cache first"},
    "--saved": {
        "action": "store_true",
        "help": "answer from saved models instead of fitting",
    },
    "--strict": {"action": "store_true", "help": "fail if a file is rejected"},
    "--test": {
        "action": "store_true",
        "help": "a trial run, kept apart in the test log",
    },
}


def _lines(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    if args.invoices and args.by_position:
        return with_date(ingest.load_invoices_by_position(workspace, args.invoices))
    if args.invoices:
        return ingest.load_invoices(workspace, args.invoices)
    if args.json_lines:
        return ingest.cleaned(read_json_lines(workspace.spark, args.json_lines))
    if not args.lines:
        raise SystemExit(
            "This job needs invoice lines: give --invoices, --json-lines or --lines"
        )
    lines = workspace.spark.read.parquet(args.lines)
    return lines if "date" in lines.columns else with_date(lines)


def _service(workspace: Workspace, args: argparse.Namespace) -> ForecastService:
    forecaster = _FORECASTERS[getattr(args, "model", "boosted")]
    target_kwargs = {
        name: getattr(args, name) for name in ("measure", "horizon") if name in args
    }
    version = getattr(args, "version", None) or MODEL_VERSION
    return ForecastService(
        workspace, lambda: _lines(workspace, args), forecaster, version, **target_kwargs
    )


def _read_requests(
    workspace: Workspace, args: argparse.Namespace, table: str = "forecast_requests"
) -> DataFrame:
    return workspace.spark.read.schema(SCHEMAS[table]).parquet(args.requests)


def _answer(
    workspace: Workspace, args: argparse.Namespace, requests: DataFrame
) -> DataFrame:
    service = _service(workspace, args)
    predict = service.predict_from_saved if args.saved else service.predict
    return predict(requests, test=args.test).select(*RESPONSE_FIELDS)


def _audit_files(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Say for each file of a folder whether it can be loaded, and why not."""
    return audit(JsonFolder(workspace.spark, args.folder, "*").read())


def _ingest(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Load a folder of invoice files into a typed table."""
    return ingest.ingest_invoices(workspace, args.folder, strict=args.strict)


def _publish_reports(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Write the country, period and t-test reports for a folder of invoice files."""
    return exploration.explore(workspace, args.folder)


def _stream_invoices(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Keep the daily store current as invoice files land in a folder."""
    InvoiceFolderWatcher(workspace, args.folder).follow(args.every).awaitTermination()
    return workspace.daily_store.read().select(*MODELLING_FIELDS)


def _store(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Load the history of the daily store, or append newly arrived invoices to it."""
    store = workspace.daily_store
    if args.append and args.reset:
        raise SystemExit("Give either --append or --reset")
    write = (
        store.append
        if args.append
        else store.reset if args.reset else store.replace_history
    )
    write(aggregate_daily_totals(_lines(workspace, args)))
    return store.read().select(*MODELLING_FIELDS)


def _merge_batches(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Bring the daily store up to date with numbered batches, which may be late or resent."""
    if (
        args.invoices or args.json_lines or args.lines
    ) and not workspace.daily_store.has_history():
        workspace.daily_store.replace_history(
            aggregate_daily_totals(_lines(workspace, args))
        )
    batches = with_date(
        workspace.spark.read.schema(SCHEMAS["production_lines"]).parquet(args.batches)
    )
    return ingest.merge_monthly_loads(workspace, batches).select(*MODELLING_FIELDS)


def _forecast(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Forecast the next days for every country and worldwide."""
    forecasts = _service(workspace, args).forecast_all(test=args.test)
    return forecasts.select(
        "series", "first_day", "last_day", "forecast_total", "forecast"
    )


def _backtest(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Score a forecaster on the last three horizons of every series."""
    service = _service(workspace, args)
    return backtest(
        service.series,
        [service.forecaster],
        horizon=service.horizon,
        measure=service.measure,
    )


def _monitor(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Set the forecasts that this workspace served against the sales that its store has received since."""
    service = _service(workspace, args)
    return monitoring.monitor_service(
        workspace, service.series, service.horizon, service.measure
    )


def _select_model(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Forecast every series with the forecaster that wins its backtest."""
    service = _service(workspace, args)
    return selection.publish_best_forecasts(
        workspace, service.series, version=service.version
    )


def _train(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Carry out a table of train requests."""
    return (
        _service(workspace, args)
        .train(_read_requests(workspace, args), test=args.test)
        .select(*RESPONSE_FIELDS)
    )


def _predict(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Answer a table of predict requests."""
    return _answer(workspace, args, _read_requests(workspace, args))


def _predict_single(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Answer a single predict request."""
    request = (1, None, "predict", args.country, args.date)
    return _answer(
        workspace,
        args,
        workspace.spark.createDataFrame([request], SCHEMAS["forecast_requests"]),
    )


def _train_forests(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Tune and save a random forest for each top series."""
    version = args.version or forests.FOREST_VERSION
    return forests.train_forests(
        workspace,
        lambda: _lines(workspace, args),
        version=version,
        test=args.test,
        refresh=args.refresh,
    )


def _score(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Answer a table of scoring requests from the saved forests."""
    requests = _read_requests(workspace, args, "scoring_requests")
    return forests.score_requests(
        workspace, requests, version=args.version or forests.FOREST_VERSION
    )


def _score_single(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Predict the 30 days from one date with the saved forest of one series."""
    version = args.version or forests.FOREST_VERSION
    date_parts = args.year, args.month, args.day
    return forests.score_request(
        workspace, args.series, *date_parts, version=version, test=args.test
    )


def _show_workspace_log(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Show the first entry of a log that this workspace's jobs wrote."""
    return workspace.logs.first_entries([args.own_log])


def _load_logs(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Load the servers' train or predict logs into a typed table."""
    return ingest.ingest_logs(workspace, args.folder, args.kind)


def _show_server_log(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Show the first entry of a server log."""
    return first_entries(
        read_log_lines(workspace.spark, args.folder, args.log.rpartition("/")[2]),
        [args.log],
    )


def _query(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    module, _, function = args.name.partition(".")
    return getattr(importlib.import_module(f"tallycast.plans.{module}"), function)(
        workspace.spark, args.folder
    )


_SOURCE_OPTIONS = ("--invoices", "--by-position", "--json-lines", "--lines")
_TARGET_OPTIONS = (*_SOURCE_OPTIONS, "--measure", "--horizon")
_SERVICE_OPTIONS = (*_TARGET_OPTIONS, "--model", "--version", "--test")
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {
    "audit": (_audit_files, ["folder"]),
    "ingest": (_ingest, ["folder", "--strict"]),
    "explore": (_publish_reports, ["folder"]),
    "watch": (_stream_invoices, ["folder", "--every"]),
    "store": (_store, [*_SOURCE_OPTIONS, "--append", "--reset"]),
    "merge": (_merge_batches, ["batches", *_SOURCE_OPTIONS]),
    "forecast": (_forecast, _SERVICE_OPTIONS),
    "backtest": (_backtest, [*_TARGET_OPTIONS, "--model"]),
    "select": (_select_model, [*_SOURCE_OPTIONS, "--version"]),
    "train": (_train, ["requests", *_SERVICE_OPTIONS]),
    "predict": (_predict, ["requests", *_SERVICE_OPTIONS, "--saved"]),
    "ask": (_predict_single, ["country", "--date", *_SERVICE_OPTIONS, "--saved"]),
    "train-forests": (
        _train_forests,
        [*_SOURCE_OPTIONS, "--version", "--refresh", "--test"],
    ),
    "score": (_score, ["requests", "--version"]),
    "ask-forest": (
        _score_single,
        ["series", "year", "month", "day", "--version", "--test"],
    ),
    "monitor": (_monitor, _TARGET_OPTIONS),
    "show-own-log": (_show_workspace_log, ["own_log"]),
    "load-logs": (_load_logs, ["folder", "kind"]),
    "show-log": (_show_server_log, ["folder", "log"]),
    "query": (_query, ["name", "folder"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallycast", description="Revenue reports and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.add_argument(
            "--workspace",
            help="folder for stores, models and logs (default: a new scratch folder)",
        )
        command.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = args.job(
            (
                Workspace(spark, args.workspace)
                if args.workspace
                else Workspace.scratch(spark)
            ),
            args,
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)
