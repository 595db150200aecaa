"""Writers for predictions and their evaluation report."""

import logging

from pyspark.sql import DataFrame

from reelkin.columns import RATING_KEY
from reelkin.operators.evaluation import prediction_report
from reelkin.session import run_concurrently
from reelkin.sources.exports import SCORED_TEXT, export_text
from reelkin.sources.filesystem import write_text
from reelkin.sources.tables import write_table

HELD_OUT = "held out"
IN_SAMPLE = "in-sample"
REPLAYED = "replayed in order of time"

logger = logging.getLogger(__name__)


def write_report(
    report: DataFrame, evaluation_type: str, output_path: str
) -> DataFrame:
    """Write a ``prediction_report`` to the ``report`` table and ``report.txt``, and log it.

    The text has five 'label: count' lines, followed by the RMSE and the evaluation type.
    """
    saved_report = write_table(report, f"{output_path}/report")
    buckets = sorted(saved_report.collect(), key=lambda row: row.bucket)
    rmse = buckets[0].rmse
    lines = [
        *(f"{row.label}: {row.n}" for row in buckets),
        f"RMSE = {'n/a' if rmse is None else rmse}",
        f"Evaluation: {evaluation_type}",
    ]
    text = "\n".join(lines)
    write_text(report.sparkSession, f"{output_path}/report.txt", text + "\n")
    logger.info(text)
    return saved_report


def write_scored(scored: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write held-out ratings with their predictions, and return these rows and their report.

    Writes the ``scored`` table, and ``((user,movie),(rating,prediction))`` lines sorted by user and
    movie to ``scored_text``.
    """
    predictions = write_table(
        scored.select(*RATING_KEY, "rating", "prediction"), f"{output_path}/scored"
    )
    report, _ = run_concurrently(
        scored.sparkSession,
        lambda: write_report(prediction_report(predictions), HELD_OUT, output_path),
        lambda: export_text(predictions, SCORED_TEXT, f"{output_path}/scored_text"),
    )
    return predictions, report
