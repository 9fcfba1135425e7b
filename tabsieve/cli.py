"""Command-line interface. Each command calls one job function, mapping arguments to its parameters by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabsieve.console import print_report
from tabsieve.functions.scores import LABEL_RULES
from tabsieve.jobs import backfill, enrich, ingest, promote, query, score, train, tune
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.logistic import PENALTY
from tabsieve.operators.features import FEATURE_COUNT
from tabsieve.plans.catalog import PLANS, run_plan
from tabsieve.session import session_builder
from tabsieve.streaming import actions, scores
from tabsieve.streaming.runner import Pace

_ENRICH_PATHS = ("actions_path", "schools_path", "postings_path", "output")
_TRAIN_PATHS = ("train_path", "test_path", "output")
_STREAM_SCORE_PATHS = ("lines_path", "models_path", "output")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


class _CommandRegistry:
    """Registers jobs as subcommands. Omitted options are suppressed so the job function's defaults apply."""

    def __init__(self, parser: argparse.ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(self, name: str, job: Callable, *path_args: str) -> argparse.ArgumentParser:
        parser = self._parsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(job=job)
        for path_arg in path_args:
            parser.add_argument(path_arg)
        return parser


def _add_enrichment_commands(commands: _CommandRegistry) -> None:
    parser = commands.add("enrich", enrich.enrich, *_ENRICH_PATHS)
    parser.add_argument("form", nargs="?", choices=enrich.FORMS, default="dataframe")

    commands.add("sql", query.run_statement, *_ENRICH_PATHS, "statement")

    parser = commands.add("backfill", backfill.load_days, *_ENRICH_PATHS)
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="YYYY-MM-DD; default: the earliest"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="included; default: the latest"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the days that are already loaded"
    )
    parser.add_argument(
        "--days-per-step", type=int, help="how many days share one pass over the log"
    )


def _add_ingestion_commands(commands: _CommandRegistry) -> None:
    commands.add("ingest-actions", ingest.store_actions, "actions_path", "output")
    commands.add("ingest-postings", ingest.store_postings, "postings_path", "output")
    commands.add("ingest-features", ingest.store_features, *_TRAIN_PATHS)
    commands.add(
        "quarantine-enrich",
        ingest.quarantine_enrichment,
        "actions_path",
        "postings_path",
        "output",
    )
    commands.add("quarantine-features", ingest.quarantine_features, *_TRAIN_PATHS)


def _print_score_report(spark: SparkSession, **arguments: object) -> None:
    """Print the threshold report for score files from a previous run."""
    print_report(score.report_score_files(spark, **arguments))


def _add_training_commands(commands: _CommandRegistry) -> None:
    def add_command(
        name: str, job: Callable, path_args: Sequence[str] = _TRAIN_PATHS
    ) -> argparse.ArgumentParser:
        parser = commands.add(name, job, *path_args)
        parser.add_argument(
            "--feature-count", type=int, help=f"default: {FEATURE_COUNT}"
        )
        return parser

    add_command("logistic-plain", train.logistic_plain)
    for parser in (
        add_command("logistic-ridge", train.logistic_ridge),
        add_command("logistic-three-class", train.logistic_three_class),
        add_command(
            "retrain",
            promote.retrain,
            ("train_path", "test_path", "models_path", "output"),
        ),
    ):
        parser.add_argument("--penalty", type=float, help=f"default: {PENALTY}")
    for parser in add_command("boosted-trees", train.boosted_trees), add_command(
        "boosted-classifier", train.boosted_classifier
    ):
        for field in fields(BoostingParams):
            option = "--" + field.name.replace("_", "-")
            parser.add_argument(
                option, type=field.type, help=f"default: {field.default}"
            )

    parser = add_command("boosted-tuning", tune.tune_boosted_trees)
    parser.add_argument("--depths", type=int, nargs="+", help=f"default: {tune.DEPTHS}")
    parser.add_argument(
        "--learning-rates",
        type=float,
        nargs="+",
        help=f"default: {tune.LEARNING_RATES}",
    )
    parser.add_argument(
        "--tree-count", type=int, help=f"default: {BoostingParams.trees}"
    )


def _add_scoring_commands(commands: _CommandRegistry) -> None:
    commands.add("score", score.score, "model_path", "test_path", "output")
    parser = commands.add("sweep", _print_score_report, "path")
    parser.add_argument("file_format", choices=score.SCORE_READERS)
    parser.add_argument(
        "--outputs",
        nargs="+",
        help="the columns after uid and label; default: by the header",
    )
    parser.add_argument(
        "--score-column", help="default: that of the job which writes such outputs"
    )
    parser.add_argument("--label-rule", choices=LABEL_RULES)


def _add_streaming_commands(commands: _CommandRegistry) -> None:
    for parser in (
        commands.add("stream-enrich", actions.start_enrichment, *_ENRICH_PATHS),
        commands.add(
            "stream-health", actions.start_log_health, "actions_path", "output"
        ),
        commands.add(
            "stream-daily",
            actions.start_daily_counts,
            "actions_path",
            "postings_path",
            "output",
        ),
        commands.add("stream-score", scores.start_scoring, *_STREAM_SCORE_PATHS),
        commands.add(
            "stream-model",
            scores.start_model_scoring,
            "lines_path",
            "model_path",
            "output",
        ),
        commands.add(
            "stream-sweep", scores.start_threshold_report, *_STREAM_SCORE_PATHS
        ),
        commands.add("stream-users", scores.start_user_scores, *_STREAM_SCORE_PATHS),
    ):
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--every-seconds", type=int, help="keep running; default: catch up and stop"
        )


def _add_plan_commands(commands: _CommandRegistry) -> None:
    parser = commands.add("run", run_plan)
    parser.add_argument("name", choices=PLANS, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {_get_docstring_summary(plan)}"
        for name, plan in PLANS.items()
    )


def _parse_args(argv: Sequence[str] | None) -> dict:
    parser = argparse.ArgumentParser(
        prog="tabsieve", description="Spark jobs for a job board's data."
    )
    commands = _CommandRegistry(parser)
    for add_commands in (
        _add_enrichment_commands,
        _add_ingestion_commands,
        _add_training_commands,
        _add_scoring_commands,
        _add_streaming_commands,
        _add_plan_commands,
    ):
        add_commands(commands)
    arguments = vars(parser.parse_args(argv))
    # Group related options into the config objects that some jobs expect.
    for parameter, config_cls in {"boosting": BoostingParams, "pace": Pace}.items():
        if overrides := {
            f.name: arguments.pop(f.name)
            for f in fields(config_cls)
            if f.name in arguments
        }:
            arguments[parameter] = config_cls(**overrides)
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, awaiting termination if it starts a streaming query."""
    arguments = _parse_args(argv)
    spark = session_builder(arguments.pop("command")).getOrCreate()
    result = arguments.pop("job")(spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
