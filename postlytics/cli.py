"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from postlytics.errors import InputError
from postlytics.jobs import (
    counting,
    labeling,
    live,
    reporting,
    scoring,
    store,
    summaries,
    training,
)
from postlytics.jobs.result import JobResult
from postlytics.labeling.services import (
    LabelService,
    configured_service,
    keyword_service,
)
from postlytics.session import get_spark
from postlytics.sources.scratch import temporary_scratch

Job = Callable[..., JobResult]

JOBS: tuple[Job, ...] = (
    counting.count_entities,
    counting.count_words,
    counting.list_entities,
    counting.split_entities_by_kind,
    counting.merge_count_files,
    counting.merge_valid_count_files,
    store.triage_dump,
    store.ingest_posts,
    store.dump_to_table,
    store.narrow_table,
    store.create_post_store,
    store.upsert_posts,
    store.create_label_store,
    store.upsert_labels,
    summaries.build_vocabulary,
    summaries.sketch_terms,
    summaries.sketch_entities,
    labeling.clean_and_label,
    labeling.label_stored_posts,
    labeling.separate_failed_labels,
    training.train_linear,
    training.train_and_evaluate,
    training.train_sequence,
    training.train_and_evaluate_sequence,
    training.train_softmax_baseline,
    training.train_embeddings,
    training.dump_to_model,
    training.predict_unlabeled,
    scoring.score_posts,
    scoring.evaluate_checkpoint,
    live.follow_entity_counts,
    live.follow_entity_totals,
    live.follow_labels,
    live.follow_hashtag_hours,
    live.follow_newest_posts,
    live.follow_sentiment,
    live.follow_replies,
    live.follow_trials,
    reporting.run_plan,
)


def build_parser(
    jobs: Sequence[Job] = JOBS, name: str = "postlytics"
) -> argparse.ArgumentParser:
    """Build an argument parser for the program ``name``, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=name)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    name: str = "postlytics",
) -> int:
    """Run the selected job, print its report as JSON, and return the exit code."""
    args = build_parser(jobs, name).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_spark(
        _to_kebab_case(args.job.__name__)
    )
    try:
        with temporary_scratch(spark):
            result = args.job(spark, **_build_kwargs(args.job, args, spark))
    except (InputError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.report))
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_cli_parameters(target: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return ``(parameter, type)`` pairs, skipping the SparkSession and stripping ``| None``."""
    return [
        (
            parameter,
            (typing.get_args(parameter.annotation) or [parameter.annotation])[0],
        )
        for parameter in inspect.signature(target).parameters.values()
        if parameter.annotation is not SparkSession
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, param_type in _get_cli_parameters(target):
        flag = f"--{_to_kebab_case(parameter.name)}"
        default = parameter.default
        if param_type is LabelService:
            parser.add_argument(flag, choices=["hosted", "keyword"], required=True)
        elif dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif default is parameter.empty:
            parser.add_argument(parameter.name, type=param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag, type=param_type, default=default, help="default: %(default)s"
            )


def _build_kwargs(
    target: Callable, args: argparse.Namespace, spark: SparkSession
) -> dict:
    kwargs = {}
    for parameter, param_type in _get_cli_parameters(target):
        value = getattr(args, parameter.name, None)
        if param_type is LabelService:
            value = (
                configured_service(spark) if value == "hosted" else keyword_service()
            )
        elif dataclasses.is_dataclass(param_type):
            value = param_type(**_build_kwargs(param_type, args, spark))
        kwargs[parameter.name] = value
    return kwargs
