"""Command-line interface: ``python -m coppice <job> <inputs> <output>``.

Each job is a function in this module. Its docstring is used as the help text, and its parameters after
``spark`` become command-line arguments, as defined in ``ARGUMENTS``.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from coppice.functions.draws import DEFAULT_SEED
from coppice.models.settings import DEFAULT_FOREST
from coppice.models.trees import TreeModels
from coppice.plans import (
    comparison,
    experiments,
    exploration,
    loading,
    mapping,
    monitoring,
    promotion,
    scaling,
    upkeep,
)
from coppice.plans.report import PREVIEW_ROWS, REPORT_FILE, publishing
from coppice.plans.study import run_study
from coppice.queries.catalog import all_queries
from coppice.session import build_core_settings, start_session
from coppice.sources import filesystem
from coppice.sources.versions import find_latest_version
from coppice.sources.workspace import write_table
from coppice.streaming import cover_map, daily_accuracy, feeds, ingest, tract_progress

SEARCHES = {plan.name: plan for plan in experiments.SEARCHES}


def study(
    spark: SparkSession, csv: str, output: str, *, seed: int, max_memory_mb: int
) -> None:
    """Load CSV files, split them, fit the default tree, tune a forest and report on both."""
    run_study(
        spark,
        csv,
        output,
        seed,
        experiments.FOREST_SEARCH.with_settings(max_memory_mb=max_memory_mb),
    )


def explore(
    spark: SparkSession, csv: str, output: str, *, sample_size: int | None, seed: int
) -> None:
    """Profile CSV files and compute the data for three charts."""
    exploration.explore(spark, csv, output, sample_size, seed)


def audit(spark: SparkSession, csv: str, output: str) -> None:
    """Validate CSV files against the record schema."""
    loading.audit_csv(spark, csv, output)


def load(spark: SparkSession, csv: str, output: str) -> None:
    """Load CSV files into a typed table and quarantine invalid rows."""
    loading.load_csv(spark, csv, output)


def validate(spark: SparkSession, cells: str, output: str) -> None:
    """Separate valid cells from those that fail a validation rule."""
    upkeep.validate_cells(spark.read.parquet(cells), output)


def merge(spark: SparkSession, cells: str, readings: str, output: str) -> None:
    """Upsert the latest readings into the cells."""
    upkeep.merge_readings(
        spark.read.parquet(cells), spark.read.parquet(readings), output
    )


def sample(spark: SparkSession, cells: str, output: str, *, seed: int) -> None:
    """Write a sample for exploration and a small CSV file for trial runs."""
    upkeep.draw_samples(spark.read.parquet(cells), output, seed=seed)


def tree(spark: SparkSession, cells: str, output: str, *, seed: int) -> None:
    """Fit and describe the default decision tree."""
    experiments.run_simple_tree(spark.read.parquet(cells), output, seed)


def tune(
    spark: SparkSession,
    cells: str,
    output: str,
    *,
    search: str,
    seed: int,
    max_memory_mb: int,
) -> None:
    """Tune the hyperparameters of a tree or forest."""
    plan = SEARCHES[search].with_settings(max_memory_mb=max_memory_mb)
    experiments.run_search(spark.read.parquet(cells), plan, output, seed)


def compare(
    spark: SparkSession, cells: str, output: str, *, seed: int, max_memory_mb: int
) -> None:
    """Compare five classifiers on the same test set. Rerun to resume after an interruption."""
    plans = [
        plan.with_settings(max_memory_mb=max_memory_mb) for plan in experiments.SEARCHES
    ]
    comparison.compare_classifiers(spark.read.parquet(cells), output, seed, plans)


def train_and_map(
    spark: SparkSession,
    cells: str,
    readings: str,
    output: str,
    *,
    seed: int,
    max_memory_mb: int,
) -> None:
    """Train and save a forest, and classify every measured cell."""
    forest = replace(DEFAULT_FOREST, max_memory_mb=max_memory_mb)
    mapping.train_and_map(
        spark.read.parquet(cells),
        spark.read.parquet(readings),
        output,
        forest,
        seed=seed,
    )


def classify(spark: SparkSession, readings: str, model: str, output: str) -> None:
    """Classify every measured cell with a saved model."""
    mapping.map_cover(
        TreeModels.load(spark, model).newest(), spark.read.parquet(readings), output
    )


def explain(spark: SparkSession, readings: str, model: str, output: str) -> None:
    """Report each feature's contribution to a saved model's prediction for every reading."""
    monitoring.report_contributions(
        TreeModels.load(spark, model).newest(), spark.read.parquet(readings), output
    )


def drift(spark: SparkSession, cells: str, readings: str, output: str) -> None:
    """Measure the drift of each month's readings relative to the labelled cells."""
    monitoring.report_drift(
        spark.read.parquet(cells), spark.read.parquet(readings), output
    )


def retrain(
    spark: SparkSession,
    cells: str,
    nodes: str,
    output: str,
    *,
    seed: int,
    max_memory_mb: int,
) -> None:
    """Train a challenger forest and promote it only if it outperforms the latest saved model."""
    forest = replace(DEFAULT_FOREST, max_memory_mb=max_memory_mb)
    promotion.challenge_saved_model(
        spark.read.parquet(cells), spark.read.parquet(nodes), output, forest, seed
    )


def sweep(spark: SparkSession, csv: str, output: str, *, at: Sequence[int]) -> None:
    """Benchmark the study at several core counts, each in a separate Spark application."""
    scaling.scaling_sweep(spark, csv, output, at)


def query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a built-in query on a folder of tables and save the result. Resumable queries checkpoint to the output."""
    query_fn = all_queries()[name]
    kwargs = (
        {"resume_in": f"{output}/progress-{name}"}
        if "resume_in" in inspect.signature(query_fn).parameters
        else {}
    )
    result = query_fn(spark, tables, **kwargs)
    with publishing(spark, output, name) as report:
        report.table(
            "Result", write_table(result, f"{report.folder}/result"), PREVIEW_ROWS
        )


def watch_csv(spark: SparkSession, csv: str, output: str, *, every: str | None) -> None:
    """Ingest CSV files as they arrive."""
    ingest.start_csv_ingest(
        feeds.read_line_stream(spark, csv), output, every
    ).awaitTermination()


def watch_readings(
    spark: SparkSession, readings: str, model: str, output: str, *, every: str | None
) -> None:
    """Update each cell's predicted cover as readings arrive."""
    latest_model = TreeModels.load(spark, model).newest()
    cover_map.start_cover_map(
        feeds.read_parquet_stream(spark, readings), latest_model, output, every
    ).awaitTermination()


def watch_scores(
    spark: SparkSession, scored: str, output: str, *, every: str | None
) -> None:
    """Update each run's daily accuracy as scored rows arrive."""
    daily_accuracy.start_daily_accuracy(
        feeds.read_parquet_stream(spark, scored), output, every
    ).awaitTermination()


def watch_cells(
    spark: SparkSession, cells: str, output: str, *, every: str | None
) -> None:
    """Update each tract's class counts as cells arrive."""
    tract_progress.start_tract_progress(
        feeds.read_parquet_stream(spark, cells), output, every
    ).awaitTermination()


JOBS = (
    *(study, explore, audit, load, sweep),
    *(
        validate,
        merge,
        sample,
        tree,
        tune,
        compare,
        train_and_map,
        classify,
        explain,
        drift,
        retrain,
        query,
    ),
    *(watch_csv, watch_readings, watch_scores, watch_cells),
)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} isn't a whole number of at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form name=value")
    return name, value


ARGUMENTS = {
    "csv": {"help": "a CSV file with a header, or a folder of them"},
    "cells": {"help": "a Parquet table of labelled cells"},
    "readings": {"help": "a Parquet table of unlabelled readings"},
    "scored": {"help": "a Parquet table of scored rows"},
    "model": {"help": "a model folder that another job has written"},
    "nodes": {
        "help": "a Parquet table of saved models, one row per node; it isn't changed"
    },
    "tables": {"help": "a folder of tables such as cover_cells.parquet"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "the folder for the results; nothing in it is overwritten"},
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "fixes splits, samples and models (default: %(default)s)",
    },
    "search": {
        "choices": SEARCHES,
        "default": experiments.FOREST_SEARCH.name,
        "help": "default: %(default)s",
    },
    "max_memory_mb": {
        "type": _positive,
        "default": DEFAULT_FOREST.max_memory_mb,
        "metavar": "MB",
        "help": "a task's memory for tree histograms, at most a quarter of its heap (default: %(default)s)",
    },
    "sample_size": {
        "type": _positive,
        "metavar": "ROWS",
        "help": "chart a sample instead of all records",
    },
    "at": {
        "type": _positive,
        "nargs": "+",
        "default": (),
        "metavar": "CORES",
        "help": "the core counts to try",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep polling, such as '1 minute'; by default, catch up and end",
    },
}


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        is_option = parameter.kind is parameter.KEYWORD_ONLY
        parser.add_argument(
            "--" + name.replace("_", "-") if is_option else name, **ARGUMENTS[name]
        )
    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument(
        "--master", help="by default, that of spark-submit or this machine"
    )
    spark_group.add_argument(
        "--cores",
        type=_positive,
        help="use only this many cores, here or on the given master",
    )
    spark_group.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. The parsed ``job`` attribute is the selected function."""
    parser = argparse.ArgumentParser(
        prog="coppice", description="Land-cover classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in a session, print the job's report, and return the exit status."""
    try:
        args.job(
            spark,
            **{name: value for name, value in vars(args).items() if name in ARGUMENTS},
        )
    except (AnalysisException, FileNotFoundError) as error:
        print(
            f"coppice {args.command}: unusable input: {str(error).splitlines()[0]}",
            file=sys.stderr,
        )
        return 1
    if version_dir := find_latest_version(spark, args.output):
        print(filesystem.read_text(spark, f"{version_dir}/{REPORT_FILE}"))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Validate the arguments before starting Spark, then run the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    with start_session(
        f"coppice {args.command}",
        build_core_settings(args.master, args.cores) | dict(args.conf),
    ) as spark:
        return run_job(spark, args)
