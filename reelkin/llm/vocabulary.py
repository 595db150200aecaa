"""Exact corpus word counts, and the reduced alphabet used as input to a recurrent network.

The counts stay distributed: each block receives only the counts of its own words. Only the most
frequent words and one total per spelling group are collected to the driver.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, length

from reelkin.functions.arrow import Batches, map_batches
from reelkin.llm.arrays import flatten_bytes, hash_slices
from reelkin.llm.blocks import (
    ADDRESS_KEY,
    MESSAGE_SCHEMA,
    BlockTable,
    ReceivedRecords,
    decode_blocks,
    unpack_messages,
    make_records,
    pack_messages,
)
from reelkin.llm.corpus import stage
from reelkin.llm.relays import (
    FAN_OUT,
    RequestProtocol,
    MergedRequests,
    Route,
    route_requests,
)
from reelkin.llm.texts import split_words

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = b""

SYMBOL_DTYPE = np.dtype("<u2")

_SUMMARY_ADDRESS = -1
_WORD_DTYPE = np.dtype([("code", "<i4"), ("count", "<i8"), ("n_bytes", "<i4")])
_COUNT_DTYPE = np.dtype([("code", "<i4"), ("count", "<i8")])
_SUMMARY_DTYPE = np.dtype(
    [("group", "<i8"), ("count", "<i8"), ("n_words", "<i8"), ("n_bytes", "<i4")]
)


class Tokens(NamedTuple):
    """A block's texts, dictionary-encoded against ``words``. Each text ends with ``END_TOKEN``."""

    codes: np.ndarray
    offsets: np.ndarray
    words: pa.LargeBinaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
        split = split_words(pc.ascii_lower(texts))
        encoded = split.strings().dictionary_encode()
        codes = np.insert(
            encoded.indices.to_numpy(), split.offsets[1:], len(encoded.dictionary)
        )
        words = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], pa.large_binary())]
        )
        return cls(codes, split.offsets + np.arange(len(split.offsets)), words)

    def of_texts(self, mask: pa.BooleanArray) -> np.ndarray:
        """Return the codes of the texts selected by ``mask``."""
        return self.codes[
            np.repeat(mask.to_numpy(zero_copy_only=False), np.diff(self.offsets))
        ]


class Alphabet(NamedTuple):
    """Maps each frequent word to its own symbol, and other words to one symbol per spelling group.

    Symbols are numbered by descending ``mass``: the sum of count + 1 over their words, plus 1 in
    each group for unseen words. ``n_tokens`` and ``n_words`` are counted on the training texts.
    """

    frequent: pa.LargeBinaryArray
    numbering: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_words: int

    def symbols(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return the symbol of each word."""
        indices = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        n_frequent, n_groups = _split_symbol_budget(len(self.mass))
        return self.numbering[
            np.where(
                indices < 0, n_frequent + _spelling_groups(words, n_groups), indices
            )
        ]

    @property
    def end(self) -> int:
        """The end-of-text symbol."""
        return int(self.numbering[0])


def count_words(
    blocks: BlockTable, n_symbols: int, fan_out: int = FAN_OUT
) -> tuple[DataFrame, Alphabet]:
    """Count the tokens of all ``is_training`` rows and return the count messages and the alphabet.

    Use ``lookup_word_counts`` to decode a block's messages.
    """
    if not 4 <= n_symbols <= np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(
            "An alphabet has at least 4 symbols, and no more than fit in 16 bits."
        )
    route = Route.to(blocks.n_buckets, fan_out)
    requests = map_batches(
        blocks.rows, partial(_emit_word_counts, route), MESSAGE_SCHEMA
    )
    protocol = RequestProtocol(
        _WORD_DTYPE, _COUNT_DTYPE, "code", partial(_combine_word_counts, route)
    )
    messages = route_requests(
        requests, route, protocol, partial(_reduce_word_counts, n_symbols)
    )
    is_summary = col("address") == _SUMMARY_ADDRESS
    summaries = map_batches(
        messages.filter(is_summary),
        _read_summaries,
        "group bigint, count bigint, n_words bigint, word binary",
    )
    return messages.filter(~is_summary), _build_alphabet(stage(summaries), n_symbols)


def lookup_word_counts(tokens: Tokens, messages: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each distinct word in a block."""
    records = unpack_messages(messages, _COUNT_DTYPE).records
    counts = np.zeros(len(tokens.words), dtype=np.int64)
    counts[records["code"]] = records["count"]
    return counts


def _split_symbol_budget(n_symbols: int) -> tuple[int, int]:
    """Return the number of symbols for frequent words and for groups, which come in pairs."""
    n_groups = n_symbols // 4 * 2
    return n_symbols - n_groups, n_groups


def _spelling_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    """Group words by a hash of their first three bytes and by whether they end in punctuation."""
    data, offsets = flatten_bytes(words)
    prefix_hashes = hash_slices(
        data, offsets[:-1], np.minimum(offsets[:-1] + 3, offsets[1:])
    )
    ends_in_punct = np.isin(
        np.append(data, np.uint8(0))[offsets[1:] - 1], list(b".,;:!?")
    )
    return (prefix_hashes % (n_groups // 2)).astype(np.int64) * 2 + (
        ends_in_punct & (np.diff(offsets) > 0)
    )


def _hash_buckets(words: pa.Array, route: Route) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    return (hash_slices(data, offsets[:-1], offsets[1:]) % route.n_buckets).astype(
        np.int64
    )


def _emit_word_counts(route: Route, batches: Batches) -> Batches:
    for batch in batches:
        for address, docs in decode_blocks(batch):
            tokens = Tokens.of(docs["text"])
            counts = np.bincount(
                tokens.of_texts(docs["is_training"]), minlength=len(tokens.words)
            )
            first_hops = route.first_stops(address, _hash_buckets(tokens.words, route))
            records = make_records(
                _WORD_DTYPE, code=np.arange(len(counts)), count=counts
            )
            yield from pack_messages(
                address, first_hops, records, tokens.words
            ).to_batches()


def _sum_word_counts(mail: ReceivedRecords) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each record's word index, the distinct words, and the total count per word."""
    encoded = mail.strings.dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    return (
        word_idx,
        encoded.dictionary,
        np.bincount(word_idx, mail.records["count"]).astype(np.int64),
    )


def _combine_word_counts(route: Route, mail: ReceivedRecords) -> MergedRequests:
    word_idx, words, counts = _sum_word_counts(mail)
    records = make_records(_WORD_DTYPE, code=np.arange(len(counts)), count=counts)
    return MergedRequests(
        _hash_buckets(words, route),
        records,
        words,
        word_idx,
        settled=np.empty(0, _COUNT_DTYPE),
    )


def _reduce_word_counts(n_symbols: int, bucket: int, mail: ReceivedRecords) -> pa.Table:
    """Reply to each sender with total counts, and emit the bucket's group totals and top words."""
    records, senders, _ = mail
    word_idx, words, counts = _sum_word_counts(mail)
    replies = make_records(_COUNT_DTYPE, code=records["code"], count=counts[word_idx])

    n_frequent, n_groups = _split_symbol_budget(n_symbols)
    groups = _spelling_groups(words, n_groups)
    lengths = pc.binary_length(words).to_numpy()
    sort_keys = pa.table(
        [lengths > 0, -counts, lengths, words], ["is_word", "rarity", "size", "word"]
    )
    top_idx = pc.bottom_k_unstable(
        sort_keys, n_frequent, sort_keys.column_names
    ).to_numpy()
    frequent_idx = top_idx[counts[top_idx] > 0]
    totals = make_records(
        _SUMMARY_DTYPE,
        group=np.arange(n_groups),
        count=np.bincount(groups, counts, n_groups),
        n_words=np.bincount(groups[counts > 0], minlength=n_groups),
    )
    summary = np.concatenate(
        [make_records(_SUMMARY_DTYPE, group=-1, count=counts[frequent_idx]), totals]
    )
    summary_words = pa.concat_arrays(
        [words.take(frequent_idx), pa.nulls(n_groups, words.type)]
    )
    summary_messages = pack_messages(
        bucket, np.full(len(summary), _SUMMARY_ADDRESS), summary, summary_words
    )
    return pa.concat_tables([pack_messages(bucket, senders, replies), summary_messages])


def _read_summaries(batches: Batches) -> Batches:
    for batch in batches:
        records, _, words = unpack_messages(batch, _SUMMARY_DTYPE)
        numeric_columns = {
            name: records[name].copy() for name in ("group", "count", "n_words")
        }
        yield pa.record_batch({**numeric_columns, "word": words.cast(pa.binary())})


def _build_alphabet(summaries: DataFrame, n_symbols: int) -> Alphabet:
    n_frequent, n_groups = _split_symbol_budget(n_symbols)
    totals = (
        summaries.filter("group >= 0")
        .groupBy("group")
        .sum("count", "n_words")
        .collect()
    )
    end_token_first = [length("word") > 0, desc("count"), length("word"), "word"]
    top_words = (
        summaries.filter("group < 0")
        .orderBy(*end_token_first)
        .limit(n_frequent)
        .collect()
    )
    frequent = pa.array(
        [bytes(row.word) for row in top_words] or [END_TOKEN], pa.large_binary()
    )

    mass = np.ones(n_symbols, dtype=np.int64)
    for group, count, n_words in totals:
        mass[n_frequent + group] += count + n_words
    for i, (row, group) in enumerate(
        zip(top_words, _spelling_groups(frequent, n_groups))
    ):
        mass[i] = row["count"] + 1
        mass[n_frequent + group] -= mass[i]
    order = np.argsort(-mass, kind="stable")
    n_tokens, n_words = (sum(row[column] for row in totals) for column in (1, 2))
    return Alphabet(
        frequent, np.argsort(order).astype(SYMBOL_DTYPE), mass[order], n_tokens, n_words
    )
