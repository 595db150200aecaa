"""Mine a lexicon of abusive words in the corpus's own languages from hand-labelled documents.

A fixed blocklist covers only one language and misses slang. The mined words give the quality
classifier additional labelling functions, which its label model weights like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.corpus import stage
from reelkin.sources.workspace import scratch_scope

MAX_LABELLED_IDS = 10_000

_SHINGLE_WORDS = 5
_MIN_TEXTS = 3
_MIN_LIFT = 15
# Chi-squared critical value for p = 0.0001 with one degree of freedom.
_MIN_G_STATISTIC = 15.14


def mine_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    known_words: tuple[str, ...] = (),
    max_ids: int = MAX_LABELLED_IDS,
) -> tuple[str, ...]:
    """Return all words that are far more frequent in toxic texts than in non-toxic ones.

    ``labels`` has doc_id and ``toxic`` (0 or 1). At most ``max_ids`` ids are sampled from it by
    hash, which bounds the size of the result. Words are ranked by Dunning's log-likelihood ratio,
    with ties broken lexicographically.

    Texts containing any of ``known_words`` are already covered and are excluded, as are null ids,
    null labels and texts without words. An id with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count once, so rare words from one widely duplicated text
    are not mistaken for abuse. The result is empty unless there are both toxic and non-toxic texts.
    """
    with scratch_scope(docs.sparkSession):
        counts = stage(
            _sample_distinct_examples(docs, labels, known_words, max_ids)
            .select("toxic", explode("words").alias("word"))
            .groupBy("word")
            .agg(
                count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("other")
            )
        )
        n_toxic, n_other = counts.agg(F.sum("toxic"), F.sum("other")).first()
        if not n_toxic or not n_other:
            return ()
        pooled_rate = (counts.toxic + counts.other) / (n_toxic + n_other)
        g_statistic = _deviance(counts.toxic, pooled_rate * n_toxic) + _deviance(
            counts.other, pooled_rate * n_other
        )
        has_high_lift = counts.toxic / n_toxic > _MIN_LIFT * counts.other / n_other
        abusive_words = counts.filter(
            (counts.toxic >= _MIN_TEXTS)
            & has_high_lift
            & (g_statistic > _MIN_G_STATISTIC)
        )
        return tuple(
            row.word
            for row in abusive_words.orderBy(g_statistic.desc(), "word").collect()
        )


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, known_words: tuple[str, ...], max_ids: int
) -> DataFrame:
    """Return ``toxic`` and the distinct ``words`` of one sampled text per label and MinHash value."""
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
    )
    words = col("words")
    shingle_hashes = transform(
        words, lambda _, i: xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
    )
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        # The explode blocks predicate pushdown below the join, which would tokenise every text.
        .select("toxic", explode(array(tokens)).alias("words"))
        .filter(~arrays_overlap(words, lit(list(known_words)).cast("array<string>")))
        .groupBy("toxic", array_min(shingle_hashes))
        .agg(F.min(array_distinct(words)).alias("words"))
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)
