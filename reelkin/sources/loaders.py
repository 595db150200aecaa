"""Load text files into typed rows and write rejected lines to a quarantine table.

Loaders materialize the parsed lines so that the result is cheap to reuse. The quarantine table is
written concurrently via ``run_in_background``. See ``read_lines`` for supported paths.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.sources import formats
from reelkin.sources.filesystem import exists
from reelkin.sources.lines import read_lines
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import run_in_background, materialize

LineParser = Callable[[DataFrame], DataFrame]

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"

_LINE_COLUMNS = ("file_name", "line_no", "status", "reason", "line")

logger = logging.getLogger(__name__)


def split_accepted_rejected(
    parsed: DataFrame, keep_unusable: bool = False, store: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into accepted rows and rejected rows for the quarantine table.

    Blank lines and valid headers are dropped. If ``store`` is false, the parsed lines are not
    materialized and each result reparses the input.
    """
    # A generator keeps Spark from inlining the parsing expressions into the filters below.
    parsed = materialize(parsed) if store else parsed.select(inline(array(struct("*"))))
    accepted_statuses = (
        [formats.VALID, formats.UNUSABLE] if keep_unusable else [formats.VALID]
    )
    is_accepted = col("status").isin(accepted_statuses)
    rejected = parsed.filter(~is_accepted & col("reason").isNotNull())
    return parsed.filter(is_accepted), rejected.select(
        "file_name", "line_no", "reason", "line"
    )


def load_ratings(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    line_format: LineParser = formats.parse_rating_csv,
    store: bool = True,
) -> DataFrame:
    """Load the line_id and typed fields of well-formed rating lines, keeping nulls and duplicates.

    Headers that do not match a positional format's column order are quarantined and logged.
    """
    parsed = line_format(read_lines(spark, path))
    accepted, rejected = split_accepted_rejected(
        parsed, keep_unusable=True, store=store
    )
    _write_quarantine(rejected, quarantine_path, check_headers=True)
    return accepted.drop(*_LINE_COLUMNS)


def load_pairs(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    line_format: LineParser = formats.parse_pair_csv,
) -> DataFrame:
    """Load one user-movie pair per valid line of text, keeping duplicates."""
    return _accept_or_quarantine(
        line_format(read_lines(spark, path)), quarantine_path
    ).select(RATING_KEY)


def load_weights(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Load directed weights from text, returning the maximum weight and line count per pair."""
    weights = _accept_or_quarantine(
        formats.parse_weight_text(read_lines(spark, path)), quarantine_path
    )
    return weights.groupBy(WEIGHT_KEY).agg(
        F.max("weight").alias("weight"), count("*").alias("n_lines")
    )


def _accept_or_quarantine(parsed: DataFrame, quarantine_path: str) -> DataFrame:
    accepted, rejected = split_accepted_rejected(parsed)
    _write_quarantine(rejected, quarantine_path)
    return accepted


def _write_quarantine(
    rejected: DataFrame, path: str, check_headers: bool = False
) -> None:
    def write() -> None:
        quarantine = write_table(rejected, path)
        if check_headers:
            _warn_on_header_mismatch(quarantine, path)

    # An existing path is an error, so write synchronously in that case to fail fast.
    if exists(rejected.sparkSession, path):
        write()
    else:
        run_in_background(rejected.sparkSession, write)


def _warn_on_header_mismatch(quarantine: DataFrame, path: str) -> None:
    headers = quarantine.filter(col("reason") == formats.HEADER_MISMATCH_REASON)
    if header := headers.orderBy("file_name").first():
        message = "%s is read by position, but its header is %r. All such files are listed in %s."
        logger.warning(message, header.file_name, header.line, path)
