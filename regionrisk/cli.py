"""Command-line interface. Run with ``python -m regionrisk JOB ...`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from regionrisk.plans import (
    facts,
    losses,
    open_data,
    source_check,
    updates,
    weather_ingest,
)
from regionrisk.plans.bundle import publish_stored_bundle
from regionrisk.plans.clean_layer import AGGREGATED_SOURCES, publish_clean_layer
from regionrisk.plans.diagnostics import publish_diagnostics
from regionrisk.plans.features import publish_feature_panel
from regionrisk.plans.flood_ingest import FLOOD_FIELDS, FLOOD_TABLE
from regionrisk.plans.panel_updates import PANEL_FOLDER, CurrentPanel
from regionrisk.plans.profile import publish_profile
from regionrisk.plans.refresh import refresh
from regionrisk.plans.tables import FEATURE_PANEL, MASTER_PANEL
from regionrisk.plans.tier_reports import publish_tiers
from regionrisk.plans.validation import EXPECTED_REGION_COUNT, validate_release
from regionrisk.queries.catalog import discover_queries
from regionrisk.runtime import materialize, create_small_dataframe
from regionrisk.session import build_session
from regionrisk.sources.http_client import HttpClient
from regionrisk.sources.paged_api import (
    LivePagedApi,
    PaginationConfig,
    RecordedPagedApi,
)
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import WRITE_OPTIONS, write_table
from regionrisk.sources.weather_api import LiveWeatherApi, RecordedWeatherApi
from regionrisk.streaming import tables as streams

Job = Callable[[SparkSession, argparse.Namespace], object]

MERGED_TABLES = {
    updates.WEATHER_HISTORY_FOLDER: updates.weather_history,
    updates.IMPACT_TOTALS_FOLDER: updates.impact_totals,
    PANEL_FOLDER: CurrentPanel,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("regionrisk").setLevel(logging.INFO)
    options.job(build_session(), options)


def _ingest_table(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.url:
        sources_df = create_small_dataframe(
            spark, [[url] for url in options.url], "source_url string"
        )
        api = LivePagedApi(sources_df, HttpClient(options.connections))
    else:
        api = RecordedPagedApi(RawTables(spark, options.replay)["flood_pages"])
    pagination = PaginationConfig(pause=options.pause)
    result = open_data.ingest_table(
        api,
        options.table,
        options.output,
        options.fields,
        pagination,
        resume=options.resume,
    )
    result.failures.show(truncate=False)


def _ingest_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    raw = RawTables(spark, options.input)
    if options.url:
        api = LiveWeatherApi(options.url, HttpClient(options.connections))
    else:
        api = RecordedWeatherApi(raw["weather_responses"])
    kwargs = {
        name: getattr(options, name) for name in ("start", "end", "force", "pause")
    }
    outcomes_df = weather_ingest.ingest_weather(
        raw["region_master"], api, f"{options.output}/weather_docs", **kwargs
    )
    outcomes_df.groupBy("outcome").count().show()


def _import_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    reports_df = losses.read_exports(spark, options.input, losses.ALL_EXPORT_COLUMNS)
    write_table(reports_df, f"{options.output}/disaster_reports.parquet", "parquet")


def _check_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    results_df = materialize(
        source_check.check_raw_tables(RawTables(spark, options.input), options.tables)
    )
    write_table(results_df, f"{options.output}/source_check", "json")
    results_df.show(truncate=False)
    if options.strict:
        source_check.require_checks_passed(results_df)


def _build_clean_layer(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        *publish_clean_layer(RawTables(spark, options.input), options.output), sep="\n"
    )


def _build_features(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_feature_panel(
        spark,
        options.master_panel or f"{options.output}/{MASTER_PANEL.folder}",
        options.output,
    )


def _build_bundle(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_stored_bundle(RawTables(spark, options.input), options.output)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    raw = RawTables(spark, options.input)
    print(
        *validate_release(
            raw, options.output, options.expected_regions, strict=options.strict
        ).verdicts,
        sep="\n",
    )


def _build_tiers(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_tiers(
        spark,
        options.feature_panel or f"{options.output}/{FEATURE_PANEL.folder}",
        options.output,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        name: getattr(options, name)
        for name in ("expected_regions", "strict", "start_over", "stop_after")
    }
    print(*refresh(RawTables(spark, options.input), options.output, **kwargs), sep="\n")


def _merge_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    history = updates.weather_history(spark, options.output)
    updates.merge_weather(RawTables(spark, options.input)["weather_docs"], history)


def _merge_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    reports_df = RawTables(spark, options.input)["disaster_reports"]
    totals = updates.impact_totals(spark, options.output)
    print(
        "Merged"
        if updates.merge_reports(reports_df, totals, options.batch_id)
        else "This batch was merged before"
    )


def _update_panel(spark: SparkSession, options: argparse.Namespace) -> None:
    raw = RawTables(spark, options.input)
    panel = CurrentPanel(spark, options.output)
    regions_df = raw["region_master"]
    batch_dfs = (raw["weather_docs"], raw["disaster_reports"])
    if options.batch_id:
        panel.update(regions_df, *batch_dfs, options.batch_id).show()
    else:
        floods_df = facts.aggregate_flood_totals(raw["flood_counts"])
        waste_df = facts.aggregate_waste_totals(raw["waste_amounts"])
        panel.build(regions_df, floods_df, waste_df, *batch_dfs)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    MERGED_TABLES[options.table](spark, options.output).compact()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    raw = RawTables(spark, options.input)
    streams.STREAMS[options.table](
        raw, f"{options.output}/{options.table}", options.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(
        discover_queries()[options.name](spark, options.input),
        f"{options.output}/{options.name}",
        options.format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "regionrisk", description="Regional flood risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_job(
        name: str, job: Job, summary: str, *, input_help: str | None = "the raw tables"
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        if input_help:
            command.add_argument(
                "--input", required=True, help=f"folder of {input_help}"
            )
        command.add_argument(
            "--output", required=True, help="folder of the published tables"
        )
        command.set_defaults(job=job)
        return command

    def add_validation_args(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--expected-regions", type=int, default=EXPECTED_REGION_COUNT
        )
        command.add_argument(
            "--strict", action="store_true", help="fail at the first failed check"
        )

    def add_rate_limit_args(command: argparse.ArgumentParser, pause: float) -> None:
        command.add_argument(
            "--pause",
            type=float,
            default=pause,
            help="seconds between two requests of a connection",
        )
        command.add_argument(
            "--connections",
            type=int,
            default=HttpClient.connections,
            help="requests made at once",
        )

    def add_paged_api_args(command: argparse.ArgumentParser) -> None:
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url", action="append", help="address of a live data set; may be repeated"
        )
        source.add_argument(
            "--replay",
            metavar="FOLDER",
            help="folder with the recorded answers, flood_pages",
        )
        command.add_argument(
            "--resume",
            action="store_true",
            help="request only the pages that are not yet landed",
        )
        add_rate_limit_args(command, PaginationConfig.pause)

    command = add_job(
        "fetch-floods",
        _ingest_table,
        "Page through flood APIs and publish their records.",
        input_help=None,
    )
    command.set_defaults(table=FLOOD_TABLE, fields=FLOOD_FIELDS)
    add_paged_api_args(command)
    command = add_job(
        "fetch-table",
        _ingest_table,
        "Page through any open-data table and keep all its fields.",
        input_help=None,
    )
    command.add_argument(
        "table", help="the name to publish it under, such as waste_amounts"
    )
    command.set_defaults(fields=None)
    add_paged_api_args(command)

    command = add_job(
        "fetch-weather",
        _ingest_weather,
        "Land a weather document for every region that has none.",
    )
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="address of the live weather API")
    source.add_argument(
        "--replay",
        action="store_true",
        help="use the recorded answers, weather_responses",
    )
    command.add_argument(
        "--start", type=date.fromisoformat, default=weather_ingest.HISTORY_START
    )
    command.add_argument(
        "--end", type=date.fromisoformat, default=weather_ingest.HISTORY_END
    )
    command.add_argument(
        "--force", action="store_true", help="fetch landed regions again"
    )
    add_rate_limit_args(command, weather_ingest.PAUSE_SECONDS)

    add_job(
        "import-reports",
        _import_reports,
        "Make one raw table of disaster CSV exports.",
        input_help="the CSV files",
    )
    command = add_job(
        "check-sources",
        _check_sources,
        "Check that every raw file has the columns that the jobs need.",
    )
    command.add_argument(
        "tables",
        nargs="*",
        default=AGGREGATED_SOURCES,
        help="raw tables; by default the summed ones",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail if a column is missing"
    )
    add_job(
        "clean", _build_clean_layer, "Publish the clean tables and the master panel."
    )
    command = add_job(
        "features", _build_features, "Publish the feature panel.", input_help=None
    )
    command.add_argument("--master-panel", help="a master panel stored elsewhere")
    add_job(
        "bundle", _build_bundle, "Publish the raw, clean and master tables together."
    )
    add_validation_args(add_job("validate", _validate, "Run the release checks."))
    command = add_job(
        "tiers",
        _build_tiers,
        "Fit and publish the vulnerability tiers.",
        input_help=None,
    )
    command.add_argument("--feature-panel", help="a feature panel stored elsewhere")

    command = add_job(
        "refresh",
        _refresh,
        "Run the unfinished stages from the raw tables to the tiers.",
    )
    add_validation_args(command)
    command.add_argument(
        "--start-over", action="store_true", help="run finished stages again"
    )
    command.add_argument("--stop-after", metavar="STAGE")

    add_job(
        "profile",
        lambda spark, options: publish_profile(spark, options.output),
        "Profile the panel.",
        input_help=None,
    )
    add_job(
        "diagnose",
        lambda spark, options: publish_diagnostics(spark, options.output),
        "Diagnose the tiers.",
        input_help=None,
    )
    add_job(
        "merge-weather",
        _merge_weather,
        "Upsert weather documents into the daily history.",
    )
    command = add_job(
        "merge-reports",
        _merge_reports,
        "Add a batch of disaster reports to the yearly totals.",
    )
    command.add_argument(
        "--batch-id",
        required=True,
        help="a name under which the batch is merged only once",
    )
    command = add_job(
        "update-panel",
        _update_panel,
        "Carry new weather and reports into the panel and log the changes.",
    )
    mode = command.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--first-build", action="store_true", help="build the panel from all raw tables"
    )
    mode.add_argument(
        "--batch-id", help="a name under which the delivery is applied only once"
    )
    command = add_job(
        "compact",
        _compact,
        "Store a merged table's current rows in one piece.",
        input_help=None,
    )
    command.add_argument("table", choices=MERGED_TABLES)
    command = add_job(
        "stream", _run_stream, "Keep a table current as files arrive in its raw table."
    )
    command.add_argument("table", choices=streams.STREAMS)
    command.add_argument(
        "--interval",
        help="keep running, for example '5 minutes'; by default stop when caught up",
    )
    command = add_job(
        "query", _run_query, "Compute one named result from the raw tables."
    )
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")
    return parser
