"""Score documents with a GRU language model trained on the corpus itself.

The network predicts the next symbol of an ``Alphabet``. When many rare words map to one symbol, its
probability is divided among them by exact corpus count, so the model covers the whole vocabulary:

    P(word | history) = P(symbol | history) * (count of the word + 1) / mass of the symbol

Training is one epoch of local SGD. Texts are hash-partitioned into shards (the ``lesson`` column).
In each of a few increasingly large phases, model replicas (the ``copy`` column) train on a few
shards each and are then averaged. No step depends on the input partitioning, so neither does the
model.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from reelkin.functions.arrow import Batches, map_batches, map_cogroups, map_groups
from reelkin.llm.arrays import to_binary_array, flatten_bytes, run_start_mask
from reelkin.llm.blocks import ADDRESS_KEY, BlockTable, decode_blocks, write_blocks
from reelkin.llm.corpus import stage, text_or_empty
from reelkin.llm.gru import NetworkShape, Trainer, init_parameters, log_likelihoods
from reelkin.llm.vocabulary import (
    SYMBOL_DTYPE,
    Alphabet,
    Tokens,
    count_words,
    lookup_word_counts,
)

# Scoring a block takes one time step per word of its longest text; large blocks amortise that cost.
BLOCK_BYTES = 2**23

_BYTES_PER_TOKEN = 8
_SHARDS_PER_REPLICA = 3
_PHASE_GROWTH = 12
_MAX_AVERAGING_ROUNDS = 64

_REPLICA_SCHEMA = "copy bigint, n_tokens bigint, n_updates double, parameters binary"
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class _Network(NamedTuple):
    parameters: np.ndarray
    n_updates: float


def score_documents(
    docs: DataFrame,
    is_training: Column,
    block_bytes: int = BLOCK_BYTES,
    shape: NetworkShape = NetworkShape(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and two
    log10 probabilities of the whole text: ``base_score`` from an add-one smoothed unigram model,
    and ``score`` from the network. Texts are split on ASCII whitespace, A-Z is lowercased, and an
    end token is appended.

    A null or empty text consists of the end token alone, and long texts are scored with their full
    history. Rows with null or duplicate ids are included, and rows with a null ``is_training`` are
    held out. Without training rows the network stays untrained. Other columns are ignored.

    Half of the symbols in ``shape`` are reserved for the most frequent words. Every other word is
    mapped to the symbol of its spelling group.
    """
    flagged_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    blocks = write_blocks(flagged_docs, block_bytes)
    counts, alphabet = count_words(blocks, shape.n_symbols)
    n_shards = math.ceil(alphabet.n_tokens * _BYTES_PER_TOKEN / block_bytes)
    score_fn = partial(
        _score_block, alphabet, shape, _train(blocks, alphabet, shape, n_shards)
    )
    return map_cogroups(blocks.rows, counts, ADDRESS_KEY, score_fn, _SCORE_SCHEMA)


def _train(
    blocks: BlockTable, alphabet: Alphabet, shape: NetworkShape, n_shards: int
) -> np.ndarray:
    """Run local SGD and return the trained parameters. Each shard is used in exactly one phase."""
    network = _Network(init_parameters(alphabet.mass, shape), 0)
    start_shard = 0
    shards = stage(_shard_training_data(blocks, alphabet, n_shards))
    while start_shard < n_shards:
        end_shard = min(max(start_shard, 1) * _PHASE_GROWTH, n_shards)
        phase_shards = shards.filter(col("lesson").between(start_shard, end_shard - 1))
        train_fn = partial(_train_replica, alphabet, shape, network)
        replicas = map_groups(phase_shards, ["copy"], train_fn, _REPLICA_SCHEMA)
        repartitioned = replicas.repartition(
            min(math.isqrt(end_shard - start_shard), _MAX_AVERAGING_ROUNDS), "copy"
        )
        partial_averages = map_batches(
            repartitioned.sortWithinPartitions("copy"),
            _average_replicas,
            _REPLICA_SCHEMA,
        ).toArrow()
        for batch in _average_replicas(partial_averages.to_batches()):
            (row,) = batch.to_pylist()
            network = _Network(
                np.frombuffer(row["parameters"], np.float32), row["n_updates"]
            )
        start_shard = end_shard
    return network.parameters


def _shard_training_data(
    blocks: BlockTable, alphabet: Alphabet, n_shards: int
) -> DataFrame:
    """Encode each training text and assign its shard, sort key (``draw``) and replica."""
    texts = map_batches(
        blocks.rows,
        partial(_encode_training_texts, alphabet),
        "doc_id bigint, symbols binary",
    )
    # Salt identical rows with a sequence number; otherwise they would all hash to the same shard.
    salted = (
        texts.groupBy(texts.columns)
        .count()
        .selectExpr("*", "explode(sequence(1, count)) twin")
    )
    return (
        salted.select("symbols", xxhash64(*texts.columns, "twin").alias("draw"))
        .withColumn("lesson", pmod("draw", lit(max(n_shards, 1))))
        .withColumn("copy", expr(f"lesson DIV {_SHARDS_PER_REPLICA}"))
    )


def _encode_training_texts(alphabet: Alphabet, batches: Batches) -> Batches:
    for batch in batches:
        for _, docs in decode_blocks(batch):
            training_docs = docs.filter(docs["is_training"])
            tokens = Tokens.of(training_docs["text"])
            symbols = to_binary_array(
                alphabet.symbols(tokens.words)[tokens.codes], tokens.offsets
            )
            columns = {
                "doc_id": training_docs["doc_id"],
                "symbols": symbols.cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def _train_replica(
    alphabet: Alphabet, shape: NetworkShape, start: _Network, texts: pa.Table
) -> pa.Table:
    trainer = Trainer(start.parameters, shape, alphabet.end, start.n_updates)
    texts = texts.sort_by([("lesson", "ascending"), ("draw", "ascending")])
    data, offsets = flatten_bytes(texts["symbols"])
    for shard in np.split(
        data, offsets[:-1][run_start_mask(texts["lesson"].to_numpy())][1:]
    ):
        trainer.learn(shard.view(SYMBOL_DTYPE))
    n_tokens = len(data) // SYMBOL_DTYPE.itemsize
    n_updates = start.n_updates + trainer.n_updates
    return pa.table(
        _make_replica_row(
            texts["copy"][0].as_py(), n_tokens, n_updates, trainer.parameters
        )
    )


def _average_replicas(batches: Batches) -> Batches:
    """Average the replicas, weighted by the number of tokens each was trained on."""
    n_tokens = n_updates = parameters = 0
    for batch in batches:
        for row in batch.to_pylist():
            n_tokens += row["n_tokens"]
            n_updates += row["n_tokens"] * row["n_updates"]
            parameters += np.float64(row["n_tokens"]) * np.frombuffer(
                row["parameters"], np.float32
            )
    if n_tokens:
        yield _make_replica_row(
            0, n_tokens, n_updates / n_tokens, parameters / n_tokens
        )


def _make_replica_row(
    replica_id: int, n_tokens: int, n_updates: float, parameters: np.ndarray
) -> pa.RecordBatch:
    serialized = parameters.astype(np.float32).tobytes()
    row = {
        "copy": replica_id,
        "n_tokens": n_tokens,
        "n_updates": float(n_updates),
        "parameters": serialized,
    }
    return pa.RecordBatch.from_pylist([row])


def _score_block(
    alphabet: Alphabet,
    shape: NetworkShape,
    parameters: np.ndarray,
    row: pa.Table,
    messages: pa.Table,
) -> pa.Table:
    ((_, docs),) = decode_blocks(row)
    tokens = Tokens.of(docs["text"])
    counts = lookup_word_counts(tokens, messages)
    symbols = alphabet.symbols(tokens.words)

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[tokens.codes], tokens.offsets[:-1])

    symbol_log_probs = log_likelihoods(
        parameters, symbols[tokens.codes], tokens.offsets, shape
    )
    symbol_log_probs /= math.log(10)
    unigram_mass = alphabet.n_tokens + alphabet.n_words + 1
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": ~docs["is_training"].to_numpy(zero_copy_only=False),
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_per_doc(np.minimum(counts, 1)),
            "train_tokens": np.full(docs.num_rows, alphabet.n_tokens),
            "base_score": sum_per_doc(np.log10((counts + 1) / unigram_mass)),
            "score": symbol_log_probs
            + sum_per_doc(np.log10((counts + 1) / alphabet.mass[symbols])),
        }
    )
