"""Tests that relays bound per-block fan-out and per-task fan-in without changing results."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from reelkin.llm import relays
from reelkin.llm.blocks import bucket_count, decode_blocks, write_blocks
from reelkin.llm.relays import FAN_OUT, Route
from reelkin.llm.vocabulary import END_TOKEN, Tokens, count_words, lookup_word_counts
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize(
    "n_bytes, n_hops", [(0, 1), (3e10, 1), (1e12, 2), (1e14, 2), (1e16, 3)]
)
def test_block_fan_out_is_bounded_at_any_corpus_size(n_bytes, n_hops):
    route = Route.to(bucket_count(n_bytes))
    buckets = np.random.default_rng(0).integers(route.n_buckets, size=130_000)
    assert len(route.spans) == n_hops and route.spans[-1] == 1
    assert len(np.unique(route.first_stops(7 << 33, buckets))) <= FAN_OUT


def test_hot_key_is_distributed_across_relays():
    route = Route.to(bucket_count(1e14))
    block_ids = [
        (task_id << 33) + block_index
        for task_id in range(500)
        for block_index in range(64)
    ]
    senders_per_relay = Counter(
        route.first_stops(block_id, np.array([5])).item() for block_id in block_ids
    )
    assert max(senders_per_relay.values()) < 4 * len(block_ids) / route.spans[0]


def test_relayed_counts_are_exact_and_task_fan_in_is_bounded(spark, monkeypatch):
    texts = [f"everywhere {generate_text(n, 10, n_distinct=300)}" for n in range(200)]
    docs = documents(spark, list(enumerate(texts))).selectExpr(
        "text", "true AS is_training"
    )
    blocks = write_blocks(docs, block_bytes=1)._replace(n_buckets=200)
    original_map_groups = relays.map_groups
    max_fan_ins = []

    def map_groups_spy(messages, *args):
        max_fan_ins.append(
            messages.groupBy("address").count().selectExpr("max(count)").first()[0]
        )
        return original_map_groups(messages, *args)

    monkeypatch.setattr(relays, "map_groups", map_groups_spy)
    messages, alphabet = count_words(blocks, n_symbols=8, fan_out=6)

    expected = Counter(
        word for text in texts for word in (*text.encode().split(), END_TOKEN)
    )
    responses = messages.toArrow()
    for address, block in decode_blocks(blocks.rows.toArrow()):
        tokens = Tokens.of(block["text"])
        counts = lookup_word_counts(
            tokens, responses.filter(pc.field("address") == address)
        )
        assert counts.tolist() == [expected[word] for word in tokens.words.to_pylist()]
    assert (alphabet.n_tokens, alphabet.n_words) == (expected.total(), len(expected))
    assert (
        blocks.n_blocks == 200 and len(max_fan_ins) == 3 and max(max_fan_ins) <= 3 * 6
    )
