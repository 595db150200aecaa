"""Benchmark contamination detection for training documents, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
window is an n-gram of ``window`` words from a benchmark item, or all the words of a shorter item.
A document word is a hit if it lies inside an occurrence of a window.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.corpus import let, lower_ascii, stage, text_or_empty, with_text
from reelkin.llm.sieve import split_by_bloom_filter

WINDOW = 13
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 2**28

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_ROW_BYTES = 48


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Return a row per document: a ``doc`` struct, n_words, hit_words, item_ids and contaminated.

    ``hit_words`` lists the zero-based positions of the hit words, and ``item_ids`` the benchmark
    items they match. A document is contaminated if at least one word in ``words_per_hit`` is a hit.
    ``carried`` selects the columns of ``doc``. They may be shuffled, so list only those you need.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is
    not listed, and a duplicate item is listed once. Documents with null or duplicate ids are each
    evaluated on their own full text. An empty benchmark gives no hits, and an empty corpus no rows.
    """
    doc_hits = _aggregate_hits(
        docs, benchmark, window, words_per_hit, max_broadcast_bytes
    )
    keyed_docs = docs.select(
        struct(*carried).alias("doc"),
        _document_key().alias("key"),
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return keyed_docs.join(doc_hits, "key", "left").select(
        "doc",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, keeping all columns.

    Only documents that match a Bloom filter of the contaminated keys go through the anti join.
    """
    doc_hits = _aggregate_hits(
        docs, benchmark, window, words_per_hit, max_broadcast_bytes
    )
    contaminated = doc_hits.filter("contaminated").select("key")
    keyed_docs = docs.select(struct("*").alias("doc"), _document_key().alias("key"))
    candidates, clean = split_by_bloom_filter(keyed_docs, contaminated)
    return clean.unionByName(candidates.join(contaminated, "key", "anti")).select(
        "doc.*"
    )


def remove_hit_words(findings: DataFrame) -> DataFrame:
    """Return all ``find_contamination`` documents with each hit word and its separator removed.

    The separator removed is the one that follows the word.
    """
    text = col("doc.text")

    def strip_hits(tokens: Column) -> Column:
        kept_indexes = array_except(
            sequence(lit(0), size(tokens.words) - 1), "hit_words"
        )
        pieces = transform(
            kept_indexes, lambda i: concat(tokens.words[i], tokens.gaps[i + 1])
        )
        return concat(tokens.gaps[0], array_join(pieces, ""))

    tokens = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        split(text, _WORD_PATTERN).alias("gaps"),
    )
    cleaned = when(size("hit_words") > 0, let(tokens, strip_hits)).otherwise(text)
    return with_text(findings, cleaned)


def _extract_words() -> Column:
    return regexp_extract_all(
        lower_ascii(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _document_key() -> Column:
    """Build a join key where equal keys imply equal text. The id avoids skew from duplicates."""
    return concat_ws(":", col("doc_id").cast("string"), sha2(text_or_empty(), 256))


def _explode_window_starts(length: Column) -> Column:
    """Explode to one row per position in ``words`` where a window of ``length`` words fits."""
    last = size("words") - length
    return explode(when((last >= 0) & (length > 0), sequence(lit(0), last))).alias(
        "start"
    )


def _window_phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each benchmark item: item_id, length and phrase."""
    items = benchmark.select("item_id", _extract_words())
    items = items.withColumn("length", least(size("words"), lit(window)))
    windows = items.select("*", _explode_window_starts(col("length"))).withColumn(
        "phrase", _window_phrase()
    )
    return stage(windows.select("item_id", "length", "phrase").distinct())


def _aggregate_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    words_per_hit: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Materialize one row per document with a hit: key, hit_words, item_ids and contaminated."""
    hits = _find_window_matches(
        docs, _build_benchmark_windows(benchmark, window), max_broadcast_bytes
    )
    spans = collect_set(struct("start", "length"))
    covered = transform(
        spans, lambda span: sequence(span.start, span.start + span.length - 1)
    )
    doc_hits = hits.groupBy("key", "n_words").agg(
        sort_array(array_distinct(flatten(covered))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    is_contaminated = size("hit_words").cast("long") * words_per_hit >= col("n_words")
    return stage(doc_hits.withColumn("contaminated", is_contaminated).drop("n_words"))


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Find every occurrence of a window, with its document key, start, length and item_id.

    Each word position probes a broadcast hash set of window prefixes. A set too large for one
    broadcast is partitioned, and the corpus is scanned once per partition, so this probe never
    shuffles the positions. Candidates are then verified by an exact join on the phrase.
    """
    n_windows, n_bytes, lengths = windows.selectExpr(
        "count(*)", "ifnull(sum(octet_length(phrase)), 0)", "collect_set(length)"
    ).first()
    n_parts = max(math.ceil(n_windows * _ROW_BYTES / max_broadcast_bytes), 1)
    parts = (
        _probe_prefix_set(docs, windows, _choose_prefix_lengths(lengths), n, n_parts)
        for n in range(n_parts)
    )
    candidates = reduce(DataFrame.union, map(stage, parts) if n_parts > 1 else parts)
    can_broadcast = n_windows * _ROW_BYTES + n_bytes <= max_broadcast_bytes
    return candidates.join(broadcast(windows) if can_broadcast else windows, "phrase")


def _choose_prefix_lengths(window_lengths: list[int]) -> list[int]:
    """Choose a few prefix lengths so that each window is looked up by more than half its words.

    This keeps a very short item from making the lookups of long windows less selective.
    """
    prefix_lengths = []
    for length in sorted(window_lengths) or [1]:
        if not prefix_lengths or length >= 2 * prefix_lengths[-1]:
            prefix_lengths.append(length)
    return prefix_lengths


def _probe_prefix_set(
    docs: DataFrame,
    windows: DataFrame,
    prefix_lengths: list[int],
    part: int,
    n_parts: int,
) -> DataFrame:
    """Return positions matching one partition of the prefix set: key, n_words, start and phrase."""

    def hash_prefix(start: Column, length: int) -> Column:
        return xxhash64(lit(length), *(get("words", start + i) for i in range(length)))

    longest_first = (
        when(col("length") >= n, hash_prefix(lit(0), n))
        for n in reversed(prefix_lengths)
    )
    prefix_set = (
        windows.withColumn("words", split("phrase", " "))
        .select(coalesce(*longest_first).alias("lead"), "length")
        .filter(pmod("lead", lit(n_parts)) == part)
        .distinct()
    )
    probe_keys = [hash_prefix(col("start"), length) for length in prefix_lengths]
    return (
        docs.select(_document_key().alias("key"), _extract_words())
        .select("*", _explode_window_starts(lit(prefix_lengths[0])))
        .withColumn(
            "lead", explode(array(probe_keys)) if len(probe_keys) > 1 else probe_keys[0]
        )
        .join(broadcast(prefix_set), "lead")
        .select(
            "key",
            size("words").alias("n_words"),
            "start",
            _window_phrase().alias("phrase"),
        )
    )
