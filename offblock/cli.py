"""Run flight-delay jobs on Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offblock.catalog import REPORTS, STREAMS
from offblock.models.fitting import RECIPES, Recipe
from offblock.operators.keyed import sum_by
from offblock.plans import (
    ingestion,
    pilot,
    preparation,
    refresh,
    runs,
    scoring,
    study,
    training,
)
from offblock.plans.inputs import read_inputs, read_records
from offblock.runtime import start_session
from offblock.settings import ALERT_THRESHOLD, DEFAULT_STUDY, StudyConfig
from offblock.sources.outputs import OutputFolder, publish_table
from offblock.sources.request_files import read_request_csv, read_request_json

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build_study(args: Namespace) -> StudyConfig:
    return StudyConfig(
        **{field.name: getattr(args, field.name) for field in fields(StudyConfig)}
    )


def _select_recipes(args: Namespace) -> list[Recipe]:
    return [recipe for recipe in RECIPES if recipe.name in args.models]


def _build_scorer(spark: SparkSession, args: Namespace) -> scoring.Scorer:
    if not (args.model and args.features):
        raise SystemExit("Scoring needs --model and --features.")
    scorer = scoring.Scorer.load(
        spark, args.model, args.features, args.threshold, args.model_name
    )
    arrivals_df = (
        read_records(spark, args.recent_arrivals, "arrivals")
        if args.recent_arrivals
        else None
    )
    return replace(
        scorer, recent_arrivals=arrivals_df, fill_with_medians=args.fill_with_medians
    )


def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load on-time export files into four typed flight tables."""
    for name, df in ingestion.load_exports(
        spark, args.exports_dir, args.output_dir
    ).items():
        print(f"{name}: {df.count()} records")


def _load_weather(spark: SparkSession, args: Namespace) -> None:
    """Load weather files into a table with one row per station and hour."""
    loader = ingestion.load_new_weather if args.resume else ingestion.load_weather
    print(f"{loader(spark, args.weather_dir, args.output_dir).count()} station hours")


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the training and validation tables, and show how many departures were dropped."""
    inputs = read_inputs(spark, args.data_dir, args.weather, args.exports, args.station)
    tables = preparation.write_feature_tables(
        inputs, args.output_dir, _build_study(args)
    )
    return sum_by(tables.output.read(preparation.DROPPED_ROWS).drop("airport"), [])


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the feature tables with one delivery of flight and weather data."""
    inputs = read_inputs(spark, args.delivery_dir)
    name = args.name or args.delivery_dir.rstrip("/")
    manifest = refresh.update_feature_tables(
        inputs, args.output_dir, name, _build_study(args)
    ).manifest
    print(f"{manifest['n_train']} training rows, {manifest['n_val']} validation rows")


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, compare and save models."""
    metrics = training.train_models(
        spark, args.features_dir, args.output_dir, _select_recipes(args)
    )
    return metrics.select(
        "model_name", "pr_auc", "roc_auc", "brier", "opt_f1", "lift", "is_best"
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive a training run and compare all archived runs with the baseline."""
    runs.archive_run(spark, args.models_dir, args.archive_dir, args.run_name)
    return runs.compare_with_baseline(spark, args.archive_dir, args.baseline)


def _evaluate_predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the saved predictions for a CSV batch against actual outcomes."""
    return pilot.evaluate_predictions(spark, args.predictions_dir, args.data_dir)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score planned flights from CSV or JSON files with a saved model."""
    scorer = _build_scorer(spark, args)
    if args.format == "csv":
        csv_requests = read_request_csv(
            spark, args.requests, args.airport, args.multiline
        )
        return scoring.score_cells(csv_requests, scorer, args.output_dir)
    if not args.airport:
        raise SystemExit("JSON requests need --airport.")
    json_requests = read_request_json(
        spark, args.requests, args.airport, args.multiline
    )
    return scoring.score_messages(json_requests, scorer, args.output_dir)


def _run_study(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the weather, feature and model stages in order, skipping completed stages."""
    executed_stages = study.run_study(
        spark,
        args.data_dir,
        args.output_dir,
        _build_study(args),
        _select_recipes(args),
        args.stop_after,
    )
    print(f"Stages run: {', '.join(executed_stages) or 'none'}")
    is_complete = args.stop_after == study.STAGES[-1]
    return study.study_outcome(spark, args.output_dir) if is_complete else None


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, show its first rows, and optionally save it."""
    report_df = REPORTS[args.name](spark, args.data_dir)
    return (
        publish_table(report_df, args.output, args.name, args.format)
        if args.output
        else report_df
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream new input into an output table, either once or at a fixed trigger interval."""
    stream = STREAMS[args.name]
    needs_model = "scorer" in inspect.signature(stream).parameters
    stream_kwargs = {"scorer": _build_scorer(spark, args)} if needs_model else {}
    return stream(spark, args.data_dir, args.output_dir, args.every, **stream_kwargs)


def _print_paths(spark: SparkSession, args: Namespace) -> None:
    """Print a table's data paths, or the superseded paths if no table is given."""
    output = OutputFolder(spark, args.output_dir)
    print(
        "\n".join(output.table_paths(args.table) if args.table else output.superseded())
    )


def _print_catalog() -> None:
    for name, query in (REPORTS | STREAMS).items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _add_study_options(parser: ArgumentParser) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("--split-date", **date_kwargs, help="first day of validation")
    parser.add_argument("--cutoff-date", **date_kwargs, help="last day of validation")
    parser.add_argument(
        "--delay-threshold-min", type=int, help="minutes that count as delayed"
    )
    parser.add_argument(
        "--weather-offset-hours", type=int, help="-1 takes the hour before"
    )
    parser.add_argument("--no-weather", dest="use_weather", action="store_false")
    parser.set_defaults(**vars(DEFAULT_STUDY))


def _add_model_options(parser: ArgumentParser) -> None:
    model_names = [recipe.name for recipe in RECIPES]
    parser.add_argument("--models", nargs="+", choices=model_names, default=model_names)


def _add_scoring_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", help="a saved model, or the output folder of 'train'"
    )
    parser.add_argument(
        "--model-name", help="which model of that folder; by default the best"
    )
    parser.add_argument(
        "--features", help="the output folder of 'prepare' or 'refresh'"
    )
    parser.add_argument("--threshold", type=float, default=ALERT_THRESHOLD)
    parser.add_argument(
        "--recent-arrivals",
        metavar="DATA_DIR",
        help="let the day before stand in where a flight's day has no arrivals yet",
    )
    parser.add_argument(
        "--fill-with-medians",
        action="store_true",
        help="give unknown weather the model's training medians instead of 0",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="offblock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command, *positionals: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        return command

    add_command("load-exports", _load_exports, "exports_dir", "output_dir")
    command = add_command("load-weather", _load_weather, "weather_dir", "output_dir")
    command.add_argument(
        "--resume", action="store_true", help="take in only unfinished files"
    )

    command = add_command("prepare", _prepare, "data_dir", "output_dir")
    command.add_argument(
        "--exports", help="read the flights from this folder of export files"
    )
    command.add_argument(
        "--weather", "--weather-dir", help="an hourly CSV, or another data folder"
    )
    command.add_argument(
        "--station", help="whose weather the CSV holds, if it does not say"
    )
    _add_study_options(command)
    command = add_command("refresh", _refresh, "delivery_dir", "output_dir")
    command.add_argument(
        "--name", help="identifies the delivery; by default its folder"
    )
    _add_study_options(command)

    _add_model_options(add_command("train", _train, "features_dir", "output_dir"))
    command = add_command("compare", _compare, "models_dir", "archive_dir", "run_name")
    command.add_argument(
        "--baseline", default="baseline", help="the run to compare with"
    )
    command = add_command("study", _run_study, "data_dir", "output_dir")
    command.add_argument("--stop-after", choices=study.STAGES, default=study.STAGES[-1])
    _add_study_options(command)
    _add_model_options(command)

    command = add_command("score", _score, "requests", "output_dir")
    command.add_argument("--format", choices=("csv", "json"), default="csv")
    command.add_argument(
        "--airport", help="where the flights depart, if the files do not say"
    )
    command.add_argument(
        "--multiline", action="store_true", help="requests may span lines"
    )
    _add_scoring_options(command)
    add_command("judge", _evaluate_predictions, "predictions_dir", "data_dir")

    command = add_command("report", _report)
    command.add_argument("name", choices=REPORTS, metavar="name", help="see 'list'")
    command.add_argument("data_dir")
    command.add_argument("--output", help="folder to store the report in")
    command.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    command = add_command("stream", _stream)
    command.add_argument("name", choices=STREAMS, metavar="name", help="see 'list'")
    command.add_argument("data_dir")
    command.add_argument("output_dir")
    command.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    _add_scoring_options(command)

    add_command("paths", _print_paths, "output_dir").add_argument("table", nargs="?")
    subparsers.add_parser("list", help="List the reports and streams.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
    elif (result := args.run(spark or start_session(), args)) is not None:
        result.show(truncate=40)
