"""Corpus table readers and DataFrame helpers shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    transform,
    translate,
    when,
    xxhash64,
)

from reelkin.sources.filesystem import exists
from reelkin.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes in size, so the Parquet writer has to check the page size after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**24),
    "parquet.compression.codec.zstd.level": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the manually annotated ``labels`` table, or return None if the corpus has none."""
    has_labels = exists(spark, f"{data_dir}/labels.parquet")
    return read_corpus_table(spark, data_dir, "labels") if has_labels else None


def stage(rows: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``rows`` to the shared folder, and free the shuffle files that led to them.

    Later steps start from the written table, so a lost executor costs only its running tasks.
    The setting that frees the files is left on for the session, so threads cannot race over it.
    """
    rows.sparkSession.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return materialize(rows, compression=compression, **_WIDE_ROW_WRITE_OPTIONS)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full text, so other columns can't clash with an operator's."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_text(nested_docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct with a new text, updating any ``n_chars`` where it changed."""
    rows = nested_docs.select("doc", text.alias("text"))
    doc = rows.doc.withField("text", rows.text)
    if "n_chars" in rows.schema["doc"].dataType.names:
        new_length = when(rows.text != rows.doc.text, length(rows.text))
        doc = doc.withField("n_chars", coalesce(new_length, rows.doc.n_chars))
    return rows.select(doc.alias("doc")).select("doc.*")


def sample_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Sample at most ``max_texts`` distinct texts by hash, for training a classifier."""
    bucket = pmod(xxhash64("text"), lit(max(docs.count(), 1)))
    sampled = docs.select("text").filter(col("text").isNotNull() & (bucket < max_texts))
    return sampled.distinct().orderBy(xxhash64("text")).limit(max_texts)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave every other character unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]
