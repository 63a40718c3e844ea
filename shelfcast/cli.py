"""Command line for the batch jobs."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfcast.learning.settings import QUICK_SETTINGS, BoostSettings
from shelfcast.operators.audit import audit_inputs
from shelfcast.plans import ingest
from shelfcast.plans.direct import run_direct
from shelfcast.plans.feature_store import build_features
from shelfcast.plans.price_updates import IncrementalGrid
from shelfcast.plans.publishing import publish_runs
from shelfcast.plans.recursive import run_recursive, save_store_models
from shelfcast.plans.updates import LiveTables
from shelfcast.queries.training import build_recursive_table
from shelfcast.session import checkpoint, session_builder
from shelfcast.sources.retail import RetailData, read_source
from shelfcast.sources.table import Table

# Learner settings exposed as CLI options, mapped to their types.
LEARNER_OPTIONS = {
    "rounds": int,
    "rate": float,
    "max_leaves": int,
    "min_leaf_rows": int,
    "rows_per_block": int,
    "seed": int,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(session_builder().getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument("inputs", help="folder of input files")
    path_parser.add_argument("output", help="folder for the results")
    table_parser = argparse.ArgumentParser(add_help=False, parents=[path_parser])
    table_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    feature_parser = argparse.ArgumentParser(add_help=False, parents=[table_parser])
    feature_parser.add_argument(
        "--narrow", action="store_true", help="store numbers in the smallest types"
    )
    reprice_parser = argparse.ArgumentParser(add_help=False, parents=[table_parser])
    reprice_parser.add_argument("delivery", help="folder of delivered price files")
    learner_parser = argparse.ArgumentParser(add_help=False, parents=[table_parser])
    learner_parser.add_argument(
        "--quick", action="store_true", help="fit only a few small trees"
    )
    for name, option_type in LEARNER_OPTIONS.items():
        learner_parser.add_argument(f"--{name.replace('_', '-')}", type=option_type)

    def add_command(
        name: str, summary: str, parent: argparse.ArgumentParser, **defaults
    ) -> None:
        subparsers.add_parser(name, help=summary, parents=[parent]).set_defaults(
            **defaults
        )

    add_command(
        "ingest-sales",
        "load delivered sales files",
        path_parser,
        command=_ingest,
        job=ingest.ingest_sales,
    )
    add_command(
        "ingest-prices",
        "load delivered price files",
        path_parser,
        command=_ingest,
        job=ingest.ingest_prices,
    )
    add_command(
        "audit",
        "list what a build would drop or leave null",
        table_parser,
        command=_audit,
    )
    add_command(
        "features", "build the feature tables", feature_parser, command=_features
    )
    add_command(
        "update",
        "merge sales reports into the live tables",
        path_parser,
        command=_update,
    )
    add_command(
        "reprice",
        "carry price files through to the live grid",
        reprice_parser,
        command=_reprice,
    )
    add_command(
        "train", "fit and save a model per store", learner_parser, command=_train
    )
    add_command(
        "direct",
        "export the blend of the direct forecasts",
        learner_parser,
        command=_forecast,
        job=run_direct,
    )
    add_command(
        "recursive",
        "export the recursive forecast",
        learner_parser,
        command=_forecast,
        job=run_recursive,
    )
    add_command(
        "publish",
        "run, archive and export all four forecasters",
        learner_parser,
        command=_publish,
    )
    return parser


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    loaded_df, quarantine_df = args.job(spark, args.inputs, args.output)
    print(f"{loaded_df.count()} rows loaded, {quarantine_df.count()} lines quarantined")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    data = RetailData.read(spark, args.inputs, args.format)
    template_df = read_source(spark, args.inputs, "forecast_template", args.format)
    findings_df = Table(spark, f"{args.output}/input_audit").write(
        audit_inputs(data, template_df)
    )
    findings_df.groupBy("finding").count().orderBy("finding").show(truncate=False)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    build_status = build_features(
        spark, args.inputs, args.output, file_format=args.format, narrow=args.narrow
    )
    for name, was_built in build_status.items():
        print(f"{name}: {'built' if was_built else 'reused'}")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    live_tables = LiveTables(RetailData.read(spark, args.inputs), f"{args.output}/live")
    live_tables.create(history=True, encodings=True)
    first_day = live_tables.apply(read_source(spark, args.inputs, "sales_reports"))
    print("no report matched" if first_day is None else f"updated from day {first_day}")


def _reprice(spark: SparkSession, args: argparse.Namespace) -> None:
    live_grid = IncrementalGrid(
        RetailData.read(spark, args.inputs, args.format), f"{args.output}/live_grid"
    )
    live_grid.create()
    live_grid.apply(args.delivery)
    print(
        f"grid at {live_grid.grid.folder.path}, {live_grid.quarantine.read().count()} lines quarantined"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    data = RetailData.read(spark, args.inputs, args.format)
    settings = replace(_build_settings(args), start_inputs=())
    save_store_models(
        checkpoint(build_recursive_table(data)), data.timeline, settings, args.output
    )
    print(f"models saved to {args.output}/store_models")


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        "exported to",
        args.job(
            spark, args.inputs, args.output, _build_settings(args), args.format
        ).path,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_runs(spark, args.inputs, args.output, _build_settings(args), args.format)
    print(f"exported to {args.output}/exports")


def _build_settings(args: argparse.Namespace) -> BoostSettings:
    overrides = {
        name: value
        for name in LEARNER_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    return replace(QUICK_SETTINGS if args.quick else BoostSettings(), **overrides)
