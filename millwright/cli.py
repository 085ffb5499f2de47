"""The command line: `python -m millwright <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from millwright.contracts import (
    Contract,
    ContractError,
    parse_contracts,
    read_documents,
)
from millwright.kinds import STANDARD_MEASURES, SensorKind
from millwright.operators.anomalies import (
    DEFAULT_ADVICE,
    DEFAULT_THRESHOLDS,
    Advice,
    Limits,
    top_components,
)
from millwright.operators.deliveries import ingest_freshness
from millwright.operators.health import latest_minutes
from millwright.operators.joins import union_all
from millwright.plans.audit import ReconciliationError, audit_layers, read_layers
from millwright.plans.bronze import release_repaired
from millwright.plans.daily import DailyJob, FullRefresh
from millwright.plans.ingest import run_ingest
from millwright.queries.index import QUERIES
from millwright.session import build_session, map_concurrently
from millwright.sources.lake import Lake
from millwright.sources.landing import landing_feeds
from millwright.sources.table import empty_frame

Options = argparse.Namespace

_REFRESHABLE_LAYERS = ("bronze", "silver", "gold")
_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _lake(options: Options) -> Lake:
    return Lake(
        build_session(),
        options.lake,
        options.schema_prefix,
        catalog=options.catalog,
        schemas=dict(options.schema),
        state=options.state,
    )


def _load_contracts(options: Options) -> dict[str, Contract]:
    return parse_contracts(read_documents(build_session(), options.contracts))


def _kinds(options: Options) -> list[SensorKind]:
    contracts = _load_contracts(options)
    return [SensorKind.from_contracts(name, contracts) for name in options.kinds]


def _build_job(options: Options) -> DailyJob:
    lake = _lake(options)
    limits = Limits(options.temp_limit, options.vibration_limit)
    documents = read_documents(lake.spark, options.contracts)
    kinds = _kinds(options)
    return DailyJob(
        lake, options.landing, documents, kinds, limits, options.advice, options.repair
    )


def _read_advice(path: str) -> list[Advice]:
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    return [Advice(tuple(entry["reasons"]), entry["text"]) for entry in entries]


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _query_options(function: Callable) -> dict[str, object]:
    """The query's parameters that can be given as text, with their defaults."""
    parameters = inspect.signature(function).parameters.values()
    return {p.name: p.default for p in parameters if type(p.default) in _TYPE_PARSERS}


def _show_rows(rows: DataFrame, count: int = 50) -> None:
    rows.drop("component_key").show(count, truncate=False)


def daily(options: Options) -> None:
    """Take new landing files through raw, bronze, silver and gold, then apply the tags."""
    refresh = FullRefresh(
        **{layer: layer in options.full_refresh for layer in _REFRESHABLE_LAYERS}
    )
    advice = _build_job(options).run(
        options.ingest_date, refresh, options.fail_on_breaking_change
    )
    _show_rows(top_components(advice))


def ingest(options: Options) -> None:
    """Only load new landing files into the raw tables."""
    lake = _lake(options)
    feeds = landing_feeds(lake.spark, options.landing, _load_contracts(options))
    run_ingest(lake, feeds.values(), options.ingest_date)


def backfill(options: Options) -> None:
    """Load one ingest date again from its files and rebuild the layers above."""
    _show_rows(top_components(_build_job(options).backfill(options.ingest_date)))


def rebuild(options: Options) -> None:
    """Build bronze, silver and gold anew from the raw tables, as after an edit of the contracts."""
    _show_rows(top_components(_build_job(options).rebuild()))


def repair(options: Options) -> None:
    """Release quarantined readings that only have sloppy codes or decimal commas."""
    lake = _lake(options)
    map_concurrently(
        lake.spark, lambda kind: release_repaired(lake, kind.readings), _kinds(options)
    )


def reconcile(options: Options) -> None:
    """Fail if rows went missing between the layers or the silver model is inconsistent."""
    lake = _lake(options)
    files = audit_layers(lake, read_layers(lake, _kinds(options)), strict=True).count()
    print(f"The layers agree on all {files} files.")


def freshness(options: Options) -> int:
    """Show each feed's ingest lag; exit with status 1 if any feed is stale."""
    lake = _lake(options)

    def lag(contract: Contract) -> DataFrame:
        raw = lake.raw(contract)
        rows = (
            raw.read()
            if raw.stored_schema()
            else empty_frame(lake.spark, contract.raw_schema)
        )
        return ingest_freshness(rows, contract, options.as_of)

    feeds = union_all(map(lag, _load_contracts(options).values())).toPandas()
    print(feeds.to_string(index=False))
    return int(feeds["stale"].any())


def report(options: Options) -> None:
    """Show the components to inspect first, and the newest aligned minutes."""
    lake = _lake(options)
    _show_rows(top_components(lake.recommendations.read()))
    _show_rows(
        latest_minutes(lake.health.read(), lake.dimension.read()).orderBy("place")
    )


def query(options: Options) -> None:
    """Run one ready-made query on a snapshot folder, or on the stored layers of a lake."""
    function = QUERIES[options.name]
    settings = dict(options.set)
    defaults = _query_options(function)
    if unknown := settings.keys() - defaults.keys():
        raise SystemExit(
            f"millwright: {options.name} has no option {', '.join(sorted(unknown))}"
        )
    arguments = {
        name: _TYPE_PARSERS[type(defaults[name])](text)
        for name, text in settings.items()
    }
    rows = function(build_session(), options.snapshot or _lake(options), **arguments)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=40)


def queries(options: Options) -> None:
    """List the ready-made queries and their options."""
    for name, function in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        for option, default in _query_options(function).items():
            print(f"{'':32}--set {option}={default}")


def _build_parser() -> argparse.ArgumentParser:
    pairs = {"type": _assignment, "action": "append", "default": []}
    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--catalog", default="spark_catalog", help="where tables are registered"
    )
    naming.add_argument(
        "--schema-prefix", default="iot", help="as in iot_raw, iot_bronze, ..."
    )
    naming.add_argument(
        "--schema", metavar="LAYER=NAME", help="one layer's schema", **pairs
    )
    naming.add_argument(
        "--state", help="the folder for the jobs' progress; default: LAKE/state"
    )

    on_lake = argparse.ArgumentParser(add_help=False, parents=[naming])
    on_lake.add_argument(
        "--lake", required=True, help="the folder that holds all tables"
    )
    on_lake.add_argument(
        "--contracts", help="a folder of JSON contracts; default: bundled"
    )
    on_lake.add_argument(
        "--kinds",
        nargs="+",
        default=list(STANDARD_MEASURES),
        help="sensor kinds to take past raw",
    )

    on_landing = argparse.ArgumentParser(add_help=False, parents=[on_lake])
    on_landing.add_argument(
        "--landing", required=True, help="the folder of yyyyMMdd folders"
    )

    on_date = argparse.ArgumentParser(add_help=False)
    on_date.add_argument(
        "--ingest-date", help="yyyyMMdd, or * for all folders; default: today"
    )

    on_job = argparse.ArgumentParser(add_help=False, parents=[on_landing])
    on_job.add_argument(
        "--repair", action="store_true", help="release mendable readings as well"
    )
    on_job.add_argument("--temp-limit", type=float, default=DEFAULT_THRESHOLDS.temp_c)
    on_job.add_argument(
        "--vibration-limit", type=float, default=DEFAULT_THRESHOLDS.vibration_velocity
    )
    on_job.add_argument(
        "--advice",
        type=_read_advice,
        default=DEFAULT_ADVICE,
        help='a JSON file with a list of {"reasons": [...], "text": "..."}',
    )

    parser = argparse.ArgumentParser(prog="millwright")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=parents,
        )
        added.set_defaults(command=command)
        return added

    for_daily = add(daily, on_job, on_date)
    for_daily.add_argument(
        "--fail-on-breaking-change",
        action="store_true",
        help="stop after raw if a new file lacks a required column",
    )
    for_daily.add_argument(
        "--full-refresh",
        nargs="*",
        choices=_REFRESHABLE_LAYERS,
        default=["silver", "gold"],
        help="the layers to rebuild; default: silver gold; name none to extend all three",
    )
    add(ingest, on_landing, on_date)
    add(backfill, on_job).add_argument("--ingest-date", required=True, help="yyyyMMdd")
    add(rebuild, on_job)
    add(repair, on_lake)
    add(reconcile, on_lake)
    add(freshness, on_lake).add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    add(report, on_lake)
    for_query = add(query, naming)
    for_query.add_argument("name", choices=QUERIES, metavar="name")
    source = for_query.add_mutually_exclusive_group(required=True)
    source.add_argument("snapshot", nargs="?", help="a folder of <table>.parquet")
    source.add_argument("--lake", help="a lake that the daily job has built")
    for_query.add_argument(
        "--set", metavar="OPTION=VALUE", help="such as a date", **pairs
    )
    for_query.add_argument("--output", help="a new folder for the result, as Parquet")
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(options) or 0
    except (ContractError, FileNotFoundError, ReconciliationError) as problem:
        print(f"millwright: {problem}", file=sys.stderr)
        return 1
