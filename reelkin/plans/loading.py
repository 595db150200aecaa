"""Queries that load and audit the raw text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.jobs import imports
from reelkin.operators.audits import count_lines_by_status
from reelkin.plans.common import table_paths, table
from reelkin.sources import formats
from reelkin.sources.workspace import new_output_path

_AUDITED_FORMATS = {
    "rating_lines": formats.parse_rating_csv,
    "holdout_lines": formats.parse_pair_csv,
    "similarity_lines": formats.parse_weight_text,
}


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed rating lines as typed rows, keeping nulls and duplicates."""
    output_path = new_output_path(spark, "ratings_csv_load")
    return imports.import_ratings(
        spark, *table_paths(data_dir, "rating_lines"), output_path
    )


def ratings_positional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating lines with exactly four plain fields, as the matrix factorization job does."""
    output_path = new_output_path(spark, "ratings_positional_load")
    return imports.import_ratings(
        spark, *table_paths(data_dir, "rating_lines"), output_path, positional=True
    )


def ratings_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed rating lines, resolving columns by name from each file's header."""
    output_path = new_output_path(spark, "ratings_header_load")
    return imports.import_ratings(
        spark, *table_paths(data_dir, "rating_lines"), output_path, by_header=True
    )


def holdout_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct holdout pairs with the number of source lines for each."""
    output_path = new_output_path(spark, "holdout_csv_load")
    return imports.import_holdout(
        spark, *table_paths(data_dir, "holdout_lines"), output_path
    )


def probe_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct probe pairs, resolving the two ID columns from each file's header."""
    output_path = new_output_path(spark, "probe_csv_load")
    return imports.import_probes(
        spark, *table_paths(data_dir, "probe_lines"), output_path
    )


def similarity_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weight files and return the maximum weight and line count per directed pair."""
    output_path = new_output_path(spark, "similarity_text_load")
    return imports.import_weights(
        spark, *table_paths(data_dir, "similarity_lines"), output_path
    )


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by parse status for each ratings, holdout and weight file."""
    audits = (
        count_lines_by_status(parse(table(spark, data_dir, name))).select(
            lit(name).alias("source"), "*"
        )
        for name, parse in _AUDITED_FORMATS.items()
    )
    return reduce(DataFrame.unionByName, audits)
