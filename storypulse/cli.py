"""Command-line interface with one subcommand per job and stream, plus ``query`` for the built-in queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storypulse import plans
from storypulse.domain import TIERS
from storypulse.jobs import handoff
from storypulse.jobs.advice import learn_rules, measure_tips
from storypulse.jobs.comparison import publish_comparison
from storypulse.jobs.dashboard import explore_posts, publish_dashboard
from storypulse.jobs.end_to_end import run_all
from storypulse.jobs.features import Enrichment, build_features, build_features_from_csv
from storypulse.jobs.ingest import ingest_posts, upsert_posts
from storypulse.jobs.lexicon import adapt_lexicon
from storypulse.jobs.names import study_names
from storypulse.jobs.scoring import (
    explain_drafts,
    score_drafts,
    score_measured_drafts,
    suggest_posting_times,
)
from storypulse.jobs.study import save_study
from storypulse.jobs.training import train_and_score
from storypulse.operators.dashboard import PAGE_SIZE, PageOrder
from storypulse.session import build_session
from storypulse.streaming.file_streams import Pacing
from storypulse.streaming.monitoring import start_accuracy_monitor
from storypulse.streaming.posts import (
    start_blog_sentiment,
    start_enrichment,
    start_tiering,
)
from storypulse.streaming.predictions import start_predicting
from storypulse.streaming.requests import start_scoring

JOBS = {
    "ingest": ingest_posts,
    "upsert": upsert_posts,
    "enrich": build_features,
    "enrich-csv": build_features_from_csv,
    "names": study_names,
    "grow-lexicon": adapt_lexicon,
    "tips": measure_tips,
    "rules": learn_rules,
    "train": train_and_score,
    "compare": publish_comparison,
    "dashboard": publish_dashboard,
    "score": score_drafts,
    "score-text": score_measured_drafts,
    "best-times": suggest_posting_times,
    "explain": explain_drafts,
    "save-study": save_study,
    "run-all": run_all,
    "export-features": handoff.export_features,
    "export-predictions": handoff.export_predictions,
    "import-features": handoff.import_features,
    "import-predictions": handoff.import_predictions,
}
STREAMS = {
    "stream-enrich": start_enrichment,
    "stream-tiers": start_tiering,
    "stream-sentiment": start_blog_sentiment,
    "stream-accuracy": start_accuracy_monitor,
    "stream-score": start_scoring,
    "stream-predict": start_predicting,
}

# Converters for command-line values, keyed by the job parameter's type annotation.
_ARG_CONVERTERS = {
    int: int,
    int | None: int,
    float: float,
    datetime | None: datetime.fromisoformat,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, with an option for each path, numeric or datetime job parameter and ``Enrichment`` field."""
    parser = argparse.ArgumentParser(
        prog="storypulse", description="Analyse and predict engagement with text posts."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name.endswith(("_dir", "_location")):
                subparser.add_argument(
                    _to_cli_flag(parameter.name),
                    required=parameter.default is parameter.empty,
                )
            elif parameter.annotation in _ARG_CONVERTERS:
                converter = _ARG_CONVERTERS[parameter.annotation]
                subparser.add_argument(
                    _to_cli_flag(parameter.name),
                    type=converter,
                    default=parameter.default,
                )
            elif parameter.name == "enrichment":
                for field in fields(Enrichment):
                    subparser.add_argument(
                        _to_cli_flag(field.name), type=int, default=field.default
                    )
        if name in STREAMS:
            subparser.add_argument(
                "--interval", help='keep running at this pace, such as "1 minute"'
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pacing.files_per_batch
            )

    def add_flag(
        command: str, flag: str, dest: str, value: object, help_text: str
    ) -> None:
        kwargs = {
            "dest": dest,
            "const": value,
            "default": argparse.SUPPRESS,
            "help": help_text,
        }
        subparsers.choices[command].add_argument(flag, action="store_const", **kwargs)

    add_flag("train", "--no-folds", "with_folds", False, "skip cross-validation")
    add_flag(
        "run-all",
        "--restart",
        "resume",
        False,
        "also rerun the jobs that have finished",
    )

    subparsers.add_parser(
        "queries", help="List the ready-made queries and what each returns."
    )
    query = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="a name that `queries` lists",
    )
    query.add_argument("--data-dir", required=True)

    explore = subparsers.add_parser(
        "explore", help=explore_posts.__doc__, argument_default=argparse.SUPPRESS
    )
    explore.add_argument("--predictions-location", required=True)
    explore.add_argument("--tiers", nargs="*", choices=TIERS)
    explore.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    explore.add_argument("--correct", action=argparse.BooleanOptionalAction)
    explore.add_argument(
        "--order", type=PageOrder, metavar="|".join(order.value for order in PageOrder)
    )
    explore.add_argument("--size", type=int)
    for subparser in (query, explore):
        subparser.add_argument(
            "--output-dir",
            default=None,
            help="a new folder for the result; else rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand to completion."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    if command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or build_session(master)
    if command in JOBS:
        if "enrichment" in inspect.signature(JOBS[command]).parameters:
            options["enrichment"] = Enrichment(
                *(options.pop(field.name) for field in fields(Enrichment))
            )
        JOBS[command](spark, **options)
    elif command in STREAMS:
        pacing = Pacing(options.pop("interval"), options.pop("files_per_batch"))
        STREAMS[command](spark, **options, pacing=pacing).awaitTermination()
    elif command == "explore":
        output_dir = options.pop("output_dir")
        _write_or_show(
            explore_posts(spark, **options), output_dir, options.get("size", PAGE_SIZE)
        )
    else:
        _write_or_show(
            discover_queries()[options["name"]](spark, options["data_dir"]),
            options["output_dir"],
        )


def _write_or_show(df: DataFrame, output_dir: str | None, num_rows: int = 20) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(num_rows, truncate=60)
