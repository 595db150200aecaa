"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs import (
    audience,
    datasets,
    diagnostics,
    factor_serving,
    factor_training,
    imports,
    neighborhood,
    preparation,
    rating_store,
    recommending,
    similarity_store,
    two_stage,
)
from reelkin.operators.presets import PRESETS, Preset
from reelkin.plans.catalog import QUERIES
from reelkin.session import build_session
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import scoped
from reelkin.streaming import factor_refresh, monitoring, ratings, serving


@scoped
def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a predefined query on a data directory and write its result as a table."""
    if name not in QUERIES:
        raise ValueError(
            f"Unknown query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return write_table(QUERIES[name](spark, data_dir), output_path)


COMMANDS: dict[str, Callable] = {
    "import-ratings": imports.import_ratings,
    "import-holdout": imports.import_holdout,
    "import-probes": imports.import_probes,
    "import-weights": imports.import_weights,
    "clean-ratings": preparation.clean_ratings,
    "split-holdout": preparation.split_holdout,
    "build-holdout": datasets.build_holdout,
    "extract-core": datasets.extract_core,
    "export-means": preparation.export_user_means,
    "export-neighbors": preparation.export_probe_neighbors,
    "upsert-ratings": rating_store.upsert_ratings,
    "cf-similarities": neighborhood.precompute_similarities,
    "cf-refresh": similarity_store.refresh_similarities,
    "cf-predict": neighborhood.predict_holdout,
    "cf-trace": neighborhood.trace_probes,
    "cf-two-stage": two_stage.run_two_stage,
    "cf-recommend": recommending.recommend_movies,
    "cf-influence": diagnostics.measure_influence,
    "cf-replay": diagnostics.replay_ratings,
    "cf-intervals": diagnostics.predict_intervals,
    "als-predict": factor_training.predict_from_files,
    "als-train": factor_training.train_model,
    "als-evaluate": factor_training.evaluate_holdout,
    "als-grid": factor_training.search_grid,
    "als-blend": factor_training.blend_models,
    "als-score": factor_serving.score_pairs,
    "als-recommend": factor_serving.recommend_movies,
    "als-neighbors": factor_serving.find_neighbors,
    "als-fold-in": factor_serving.fold_in_users,
    "als-explain": factor_serving.explain_pairs,
    "als-segments": audience.segment_users,
    "compare-models": diagnostics.compare_models,
    "mine-rules": audience.mine_rules,
    "suggest-by-rules": audience.suggest_by_rules,
    "validate-rules": audience.mine_validated_rules,
    "evaluate-rules": audience.evaluate_suggestions,
    "chart-movies": audience.publish_chart,
    "next-movies": audience.publish_next_movies,
    "stream-ratings": ratings.ingest_rating_files,
    "stream-means": ratings.track_user_means,
    "stream-requests": serving.answer_requests,
    "stream-error": monitoring.track_daily_error,
    "stream-activity": monitoring.track_movie_activity,
    "stream-factors": factor_refresh.refresh_factors,
    "query": run_query,
}


def parse_args(argv: Sequence[str] | None = None) -> tuple[Callable, dict[str, Any]]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Collaborative filtering jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options["command"]]
    return job, {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Any report it writes is also logged."""
    job, job_kwargs = parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    with build_session(f"reelkin {job.__name__}") as spark:
        job(spark, **job_kwargs)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    _session, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add the CLI option for a parameter, or one option per field for a settings dataclass."""
    if annotation is Preset:
        kwargs = {"choices": list(PRESETS), "default": default.rule.value}
    elif is_dataclass(annotation):
        for field in fields(annotation):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    elif default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, **_get_argparse_kwargs(annotation)}
    if kwargs.get("default"):
        kwargs["help"] = "default: %(default)s"
    parser.add_argument(
        f"--{name.removesuffix('_path').replace('_', '-')}", dest=name, **kwargs
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime:
        return {"type": _instant}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is UnionType:
        return {"type": get_args(annotation)[0]}
    if issubclass(annotation, StrEnum):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": annotation}


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    annotation = parameter.annotation
    if annotation is Preset:
        return PRESETS[options[parameter.name]]
    if is_dataclass(annotation):
        return replace(
            parameter.default, **{f.name: options[f.name] for f in fields(annotation)}
        )
    return options[parameter.name]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
