"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from
their agreement, and its posteriors train a linear scorer on hashed words, word bigrams, byte
trigrams and word shapes, and on the text metrics. This is done for two aspects: ``quality`` (prose,
not junk) and ``civility`` (not abusive). Manual labels, if available, are only used to mine a word
list for additional labelling functions and never train the scorer directly.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct
from pyspark.sql.types import StructType

from reelkin.functions.arrow import Batches, map_batches, to_lists, to_matrix
from reelkin.llm.arrays import flatten_bytes
from reelkin.llm.corpus import sample_texts, stage
from reelkin.llm.label_model import LabelModel, fit_label_model, logistic
from reelkin.llm.lexicon import mine_abusive_words
from reelkin.llm.quality_grams import (
    N_FAMILIES,
    N_HASH_BUCKETS,
    count_ngrams,
    mean_ngram_weights,
    gram_weights,
    extract_hashed_ngrams,
)
from reelkin.llm.quality_signals import (
    INSULTS,
    LABELLING_FUNCTIONS,
    N_FEATURES,
    WordLists,
    extract_hashed_features,
    compute_text_metrics,
    generate_corrupted_variants,
    votes,
    remove_words,
)
from reelkin.llm.texts import Words, split_batches_by_bytes, split_words

ASPECTS = tuple(LABELLING_FUNCTIONS)
MAX_TRAINING_TEXTS = 10_000
MIN_SCORE = 0.5

_AUGMENTATION_MODULUS = 32
_L2_PENALTY = 0.1
_NEWTON_STEPS = 10
_LINE_SEARCH_STEPS = 0.5 ** np.arange(6)
_EXAMPLES_PER_CHUNK = 1024
_N_FOLDS = 4
_N_INPUTS = N_FEATURES + len(ASPECTS) * N_FAMILIES
_COUNTS_SHAPE = 1 + len(ASPECTS), N_FAMILIES, N_HASH_BUCKETS

# Mean n-gram weights are small. Scale them so the L2 penalty treats them like the other features.
_EVIDENCE_PER_NAT = 10


class QualityModel(NamedTuple):
    """The label model for each aspect and the parameters of the linear scorer.

    ``weights`` has one column per aspect. Its rows are the word shape and text metric coefficients,
    then one coefficient per table in ``gram_weights``, and finally the bias.
    """

    label_models: dict[str, LabelModel]
    weights: np.ndarray
    gram_weights: np.ndarray
    lists: WordLists


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_texts: int = MAX_TRAINING_TEXTS,
    insults: tuple[str, ...] = INSULTS,
    beyond_lists: bool = False,
) -> QualityModel:
    """Fit the label models on all documents and the scorer on a sample of up to ``max_texts``.

    If ``labels`` (doc_id, toxic) is given, ``mine_abusive_words`` mines extra words from at most
    ``max_texts`` labelled ids, so abuse that contains none of the ``insults`` is also detected.

    About one in 32 sampled texts is augmented with four corrupted variants to cover rare defects.
    N-gram weights are computed out of fold, so training texts are featurised like unseen ones.

    With ``beyond_lists``, abusive texts are added again with their ``insults`` removed, so the
    scorer learns the context of those words. If such texts are few, this causes false positives.

    Only the mined words, vote pattern counts, fixed-size hash tables and the sample's features are
    collected to the driver. An empty corpus gives a model that scores everything 0.5.
    """
    suspects = (
        () if labels is None else mine_abusive_words(docs, labels, insults, max_texts)
    )
    lists = WordLists(insults, suspects)
    schema = "aspect string, votes array<tinyint>, n bigint"
    partial_counts = map_batches(
        docs.select("text"), partial(_count_vote_patterns, lists), schema
    )
    vote_counts = (
        partial_counts.groupBy("aspect", "votes").agg(F.sum("n").alias("n")).collect()
    )
    label_models = {}
    for aspect, labelling_fns in LABELLING_FUNCTIONS.items():
        rows = sorted(row for row in vote_counts if row.aspect == aspect)
        patterns = np.array([row.votes for row in rows]).reshape(-1, len(labelling_fns))
        label_models[aspect] = fit_label_model(
            patterns, np.array([row.n for row in rows])
        )

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    sample = stage(sample_texts(docs, max_texts)).select(
        "text",
        (F.hash("text") % _AUGMENTATION_MODULUS == 0).alias("is_spoiled"),
        (crc32("text") % _N_FOLDS).alias("fold"),
    )
    counts = _count_ngrams_by_fold(sample, label_models, lists)
    total_counts = counts.sum(axis=0)
    out_of_fold_weights = [
        gram_weights(total_counts - fold_counts) for fold_counts in counts
    ]
    examples = map_batches(
        sample.repartition(n_cores),
        partial(
            _build_training_examples,
            label_models,
            lists,
            out_of_fold_weights,
            beyond_lists,
        ),
        "features binary, labels array<double>",
    ).toArrow()
    weights = np.column_stack([_fit_scorer(examples, i) for i in range(len(ASPECTS))])
    return QualityModel(label_models, weights, gram_weights(total_counts), lists)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each document, returning a ``doc`` struct, quality_score, civility_score and ``keep``.

    ``doc`` holds the input columns. A document is kept if both scores reach ``min_score`` and it
    has at least one word, so null and blank texts are rejected. Length alone does not reject short
    texts, and long texts are not truncated. Scores depend only on the row's text, not on its id.
    """
    wrapped = docs.select("text", struct("*").withField("text", lit("")).alias("doc"))
    schema = StructType(list(wrapped.schema))
    for aspect in ASPECTS:
        schema.add(f"{aspect}_score", "double")
    scored = map_batches(
        wrapped, partial(_score, model, min_score), schema.add("keep", "boolean")
    )
    return scored.withColumn("doc", col("doc").withField("text", col("text"))).drop(
        "text"
    )


def drop_rejected(scored: DataFrame) -> DataFrame:
    """Return the documents that ``score_quality`` marked to keep, with their original columns."""
    return scored.filter("keep").select("doc.*")


def _count_ngrams_by_fold(
    sample: DataFrame, models: dict[str, LabelModel], lists: WordLists
) -> np.ndarray:
    counts = np.zeros((_N_FOLDS, *_COUNTS_SHAPE), dtype=np.int64)
    by_fold = sample.repartition(_N_FOLDS**2, "fold")
    count_fn = partial(_count_batch_ngrams, models, lists)
    for fold, compressed in map_batches(
        by_fold, count_fn, "fold bigint, counts binary"
    ).collect():
        flat_counts = np.frombuffer(
            pa.decompress(compressed, counts[fold].nbytes, "zstd"), "<i8"
        )
        counts[fold] += flat_counts.reshape(_COUNTS_SHAPE)
    return counts


def _fit_scorer(examples: pa.Table, aspect_idx: int) -> np.ndarray:
    """Fit an L2-regularised logistic regression to one aspect's soft labels by Newton's method."""

    def iter_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in examples.to_batches(_EXAMPLES_PER_CHUNK):
            design = np.ones((batch.num_rows, _N_INPUTS + 1), dtype=np.float32)
            design[:, :-1] = (
                flatten_bytes(batch["features"])[0].view("<f2").reshape(-1, _N_INPUTS)
            )
            yield design, to_matrix(batch["labels"], len(ASPECTS))[
                :, aspect_idx
            ].astype(np.float32)

    weights = np.zeros(_N_INPUTS + 1, dtype=np.float32)
    for _ in range(_NEWTON_STEPS):
        gradient = _L2_PENALTY * weights
        hessian = _L2_PENALTY * np.eye(len(weights))
        for design, labels in iter_chunks():
            scores = logistic(design @ weights)
            gradient += (scores - labels) @ design
            design *= np.sqrt(scores * (1 - scores))[:, None]
            hessian += design.T @ design
        steps = np.outer(_LINE_SEARCH_STEPS, np.linalg.solve(hessian, gradient))
        candidates = (weights - steps).astype(np.float32)
        losses = _L2_PENALTY / 2 * np.square(candidates, dtype=float).sum(axis=1)
        for design, labels in iter_chunks():
            logits = candidates @ design.T
            losses += (np.logaddexp(0, logits) - labels * logits).sum(axis=1)
        weights = candidates[losses.argmin()]
    return weights


def _count_vote_patterns(lists: WordLists, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        metrics = compute_text_metrics(split_words(batch["text"]), lists)
        for aspect in ASPECTS:
            patterns, counts = np.unique(
                votes(metrics, aspect), axis=0, return_counts=True
            )
            yield pa.record_batch(
                {
                    "aspect": [aspect] * len(counts),
                    "votes": to_lists(patterns),
                    "n": counts,
                }
            )


def _iter_training_texts(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Yield (fold, texts) for each fold in each batch, with the corrupted variants appended."""
    for batch in split_batches_by_bytes(batches):
        for fold in batch["fold"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["fold"], fold))
            texts = rows["text"].cast(pa.binary())
            to_corrupt = texts.filter(rows["is_spoiled"]).to_pylist()
            corrupted = [
                variant
                for text in to_corrupt
                for variant in generate_corrupted_variants(text)
            ]
            yield fold, pa.concat_arrays([texts, pa.array(corrupted, pa.binary())])


def _compute_posteriors(
    words: Words, models: dict[str, LabelModel], lists: WordLists
) -> np.ndarray:
    metrics = compute_text_metrics(words, lists)
    return np.column_stack(
        [models[aspect].posterior(votes(metrics, aspect)) for aspect in ASPECTS]
    )


def _build_feature_matrix(
    texts: pa.Array, words: Words, lists: WordLists, weights: np.ndarray
) -> np.ndarray:
    """Build the scorer's input features, one row per text."""
    ngram_features = _EVIDENCE_PER_NAT * mean_ngram_weights(
        extract_hashed_ngrams(texts, words), weights
    )
    return np.column_stack(
        [
            extract_hashed_features(words, compute_text_metrics(words, lists)),
            ngram_features,
        ]
    )


def _count_batch_ngrams(
    models: dict[str, LabelModel], lists: WordLists, batches: Batches
) -> Batches:
    counts_by_fold = {}
    for fold, texts in _iter_training_texts(batches):
        words = split_words(texts)
        counts = count_ngrams(
            extract_hashed_ngrams(texts, words),
            _compute_posteriors(words, models, lists),
        )
        counts_by_fold[fold] = counts_by_fold.get(fold, 0) + counts
    for fold, counts in counts_by_fold.items():
        compressed = pa.compress(counts.astype("<i8").tobytes(), "zstd", asbytes=True)
        yield pa.record_batch({"fold": [fold], "counts": [compressed]})


def _build_training_examples(
    models: dict[str, LabelModel],
    lists: WordLists,
    weights: list[np.ndarray],
    beyond_lists: bool,
    batches: Batches,
) -> Batches:
    def to_record_batch(features: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        packed = pa.array(
            [row.tobytes() for row in features.astype("<f2")], pa.binary()
        )
        return pa.record_batch({"features": packed, "labels": to_lists(labels)})

    for fold, texts in _iter_training_texts(batches):
        words = split_words(texts)
        labels = _compute_posteriors(words, models, lists)
        yield to_record_batch(
            _build_feature_matrix(texts, words, lists, weights[fold]), labels
        )
        is_abusive = labels[:, ASPECTS.index("civility")] < MIN_SCORE
        if beyond_lists and is_abusive.any():
            redacted = remove_words(texts.filter(is_abusive), lists.insults)
            features = _build_feature_matrix(
                redacted, split_words(redacted), lists, weights[fold]
            )
            yield to_record_batch(features, labels[is_abusive])


def _score(model: QualityModel, min_score: float, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        words = split_words(batch["text"])
        features = _build_feature_matrix(
            batch["text"], words, model.lists, model.gram_weights
        )
        scores = logistic(features @ model.weights[:-1] + model.weights[-1])
        for aspect, aspect_scores in zip(ASPECTS, scores.T):
            batch = batch.append_column(f"{aspect}_score", pa.array(aspect_scores))
        keep = (scores >= min_score).all(axis=1) & (np.diff(words.offsets) > 0)
        yield batch.append_column("keep", pa.array(keep))
