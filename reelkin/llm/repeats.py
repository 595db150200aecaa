"""Distributed exact substring deduplication, shared by the byte-level and word-level operators.

Equal windows have equal anchors, so the corpus can be partitioned by anchor without losing matches:

1. Each block counts its anchors. The buckets report which of them occur more than once.
2. The block deduplicates the fragments of those anchors and sends them to the buckets.
3. Each bucket marks later copies of a fragment as duplicates, and a ``Matcher`` compares the rest.
4. Each block merges its repeated windows into maximal spans and removes them.

Hashes only select candidates for comparison; removal requires an exact match. To limit skew, the
fragments of a hot anchor are repartitioned by window, so no key sends a bucket more than one record
per sender, and ``relays`` bounds the number of senders.
"""

from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.functions.arrow import Batches, map_batches, map_cogroups
from reelkin.llm import arrays
from reelkin.llm.blocks import (
    ADDRESS_KEY,
    MESSAGE_SCHEMA,
    ReceivedRecords,
    decode_blocks,
    unpack_messages,
    make_records,
    pack_messages,
    write_blocks,
)
from reelkin.llm.corpus import select_id_and_text
from reelkin.llm.relays import (
    FAN_OUT,
    RequestProtocol,
    MergedRequests,
    Route,
    route_requests,
)
from reelkin.llm.texts import BATCH_BYTES
from reelkin.llm.winnowing import WinnowingParams, Fragments, split_into_fragments

HOT_ANCHOR_THRESHOLD = 2**16

_MATCH_SHARD_BYTES = 2**17
_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHOR_DTYPE = np.dtype([("key", "<i8"), ("count", "<u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("key", "<i8"), ("is_hot", "?")])
_FRAGMENT_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("start", "<i4"),
        ("n_bytes", "<i4"),
        ("n_windows", "<i2"),
        ("recurs", "?"),
    ]
)
# A run of windows in the fragment at ``start``. For _REPEATED, they are repeats beginning at window
# offset ``source``. Otherwise, they inherit the status of the equal windows at position ``source``.
_FINDING_DTYPE = np.dtype(
    [("kind", "i1"), ("start", "<i4"), ("n_windows", "<i4"), ("source", "<i4")]
)
_REPEATED, _LIKE_WINDOW, _LIKE_FRAGMENT = range(3)

_RESULT_SCHEMA = "doc_id bigint, n_units bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class EncodedUnits(NamedTuple):
    """The bytes of a block's units, and the index of each text's first unit.

    Unit i starts at byte ``bounds[i]``. If ``bounds`` is None, each byte is a unit.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray | None = None

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of each range of units."""
        if self.bounds is not None:
            starts = self.bounds[starts]
            ends = self.bounds[ends]
        return arrays.take_slices(self.data, starts, ends)


class Matcher(Protocol):
    """Interface for tokenizing text into units and finding equal windows among fragments."""

    anchoring: WinnowingParams
    within_documents: bool

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for each unit position, and the index of each text's first unit."""

    def spelling(self, texts: pa.Array) -> EncodedUnits:
        """Encode the texts as the units used for comparison and output."""

    def window_classes(self, fragments: pa.Array) -> np.ndarray:
        """Return a small class ID per window of each fragment, equal iff the windows are equal."""


def remove_repeats(
    docs: DataFrame,
    matcher: Matcher,
    block_bytes: int = BATCH_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove each window that also occurs earlier, returning doc_id, n_units, removed and kept."""
    blocks = write_blocks(select_id_and_text(docs), block_bytes)
    route = Route.to(blocks.n_buckets, fan_out)

    anchors = map_batches(
        blocks.rows, partial(_count_anchors, matcher, route), MESSAGE_SCHEMA
    )
    anchor_protocol = RequestProtocol(
        _ANCHOR_DTYPE, _SHARED_ANCHOR_DTYPE, "key", _merge_anchors
    )
    shared_anchors = route_requests(
        anchors, route, anchor_protocol, partial(_find_shared_anchors, hot_anchor)
    )

    send_fragments = partial(_send_fragments, matcher, route)
    fragments = map_cogroups(
        blocks.rows, shared_anchors, ADDRESS_KEY, send_fragments, MESSAGE_SCHEMA
    )
    fragment_protocol = RequestProtocol(
        _FRAGMENT_DTYPE, _FINDING_DTYPE, "start", _merge_fragments
    )
    findings = route_requests(
        fragments, route, fragment_protocol, partial(_find_repeated_fragments, matcher)
    )

    findings = findings.withColumn("address", expr("if(address < 0, sender, address)"))
    deduplicate_block = partial(_remove_block_repeats, matcher)
    return map_cogroups(
        blocks.rows, findings, ADDRESS_KEY, deduplicate_block, _RESULT_SCHEMA
    )


def _make_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket ID in the high 32 bits and a hash fingerprint in the low 32."""
    return (hashes % np.uint64(n_buckets << 32)).astype(np.int64)


def _count_anchors(matcher: Matcher, route: Route, batches: Batches) -> Batches:
    for batch in batches:
        for address, docs in decode_blocks(batch):
            fragments = split_into_fragments(
                *matcher.hashes(docs["text"]), matcher.anchoring
            )
            keys = _make_bucket_keys(fragments.anchors, route.n_buckets)
            recurring_keys = keys[fragments.recurs & matcher.within_documents]
            keys, counts = np.unique(
                np.append(keys, recurring_keys), return_counts=True
            )
            records = make_records(_ANCHOR_DTYPE, key=keys, count=counts)
            yield from pack_messages(
                address, route.first_stops(address, keys >> 32), records
            ).to_batches()


def _merge_anchors(mail: ReceivedRecords) -> MergedRequests:
    """Sum the counts per anchor, saturating at the maximum value of the count field."""
    encoded = pc.dictionary_encode(mail.records["key"].copy())
    anchor_idx = encoded.indices.to_numpy()
    keys = encoded.dictionary.to_numpy()
    totals = np.minimum(
        np.bincount(anchor_idx, mail.records["count"]),
        np.iinfo(_ANCHOR_DTYPE["count"]).max,
    )
    records = make_records(_ANCHOR_DTYPE, key=keys, count=totals)
    return MergedRequests(
        keys >> 32, records, None, anchor_idx, settled=np.empty(0, _SHARED_ANCHOR_DTYPE)
    )


def _find_shared_anchors(
    hot_anchor: int, bucket: int, mail: ReceivedRecords
) -> pa.Table:
    merged = _merge_anchors(mail)
    totals = merged.records["count"][merged.into]
    (shared_idx,) = np.nonzero(totals > 1)
    is_hot = totals[shared_idx] >= hot_anchor
    responses = make_records(
        _SHARED_ANCHOR_DTYPE, key=mail.records["key"][shared_idx], is_hot=is_hot
    )
    return pack_messages(bucket, mail.senders[shared_idx], responses)


class _Block:
    """The document IDs and encoded text of a block, used to build its fragment requests."""

    def __init__(self, matcher: Matcher, docs: pa.RecordBatch):
        self._matcher = matcher
        self._doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self._spelling = matcher.spelling(docs["text"])

    def strings(self, fragments: Fragments) -> pa.LargeBinaryArray:
        """Return the bytes of each fragment."""
        ends = (
            fragments.starts + fragments.n_windows + self._matcher.anchoring.window - 1
        )
        return self._spelling.between(fragments.starts, ends)

    def precedence(self, fragments: Fragments) -> dict[str, np.ndarray]:
        """Return the sort keys that determine which of two equal fragments comes first."""
        doc_idx = np.searchsorted(self._spelling.offsets, fragments.starts, "right") - 1
        position = fragments.starts - self._spelling.offsets[doc_idx]
        return {
            "doc_id": self._doc_ids[doc_idx],
            "place": position * self._matcher.within_documents,
        }

    def distinct(
        self, fragments: Fragments, kind: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate by content, returning a first-occurrence mask and findings for the rest."""
        ranks = _position_ranks(**self.precedence(fragments))
        first_idx, is_later = _find_first_occurrences(
            arrays.factorize(self.strings(fragments)), ranks
        )
        sources = fragments.starts[first_idx]
        findings = make_records(
            _FINDING_DTYPE,
            kind=np.where(is_later, _REPEATED, kind),
            start=fragments.starts,
            n_windows=fragments.n_windows,
            source=np.where(is_later, 0, sources),
        )
        is_first = sources == fragments.starts
        return is_first, findings[~is_first]


def _send_fragments(
    matcher: Matcher, route: Route, row: pa.Table, replies: pa.Table
) -> pa.Table:
    """Build fragment requests for the buckets. Local findings are sent to ``~address``."""
    ((address, docs),) = decode_blocks(row)
    block = _Block(matcher, docs)
    shared = unpack_messages(replies, _SHARED_ANCHOR_DTYPE).records
    fragments = split_into_fragments(*matcher.hashes(docs["text"]), matcher.anchoring)
    shared_idx = pc.index_in(
        _make_bucket_keys(fragments.anchors, route.n_buckets),
        pa.array(shared["key"].copy()),
    )
    fragments = fragments.pick(shared_idx.is_valid().to_numpy(zero_copy_only=False))
    is_hot = shared["is_hot"][shared_idx.drop_null().to_numpy()]
    is_first, fragment_findings = block.distinct(fragments, _LIKE_FRAGMENT)

    hot_fragments = fragments.pick(is_first & is_hot)
    starts = arrays.concat_ranges(hot_fragments.starts, hot_fragments.n_windows)
    windows = Fragments(
        starts, np.ones_like(starts), None, recurs=np.zeros(len(starts), bool)
    )
    data, offsets = arrays.flatten_bytes(block.strings(windows))
    windows = windows._replace(
        anchors=arrays.hash_slices(data, offsets[:-1], offsets[1:])
    )
    is_first_window, window_findings = block.distinct(windows, _LIKE_WINDOW)

    field_pairs = zip(fragments.pick(is_first & ~is_hot), windows.pick(is_first_window))
    outgoing = Fragments(*map(np.concatenate, field_pairs))
    keys = _make_bucket_keys(outgoing.anchors, route.n_buckets)
    records = make_records(
        _FRAGMENT_DTYPE,
        key=keys,
        start=outgoing.starts,
        n_windows=outgoing.n_windows,
        recurs=outgoing.recurs & matcher.within_documents,
        **block.precedence(outgoing),
    )
    local_findings = np.concatenate([fragment_findings, window_findings])
    requests = pack_messages(
        address,
        route.first_stops(address, keys >> 32),
        records,
        block.strings(outgoing),
    )
    return pa.concat_tables(
        [
            requests,
            pack_messages(
                address, np.full(len(local_findings), ~address), local_findings
            ),
        ]
    )


def _merge_fragments(mail: ReceivedRecords) -> MergedRequests:
    """Forward the earliest of equal fragments. Later ones are repeats, and ties share its result."""
    records, _, strings = mail
    ranks = _position_ranks(records["doc_id"], records["place"])
    first_idx, is_later = _find_first_occurrences(arrays.factorize(strings), ranks)
    unique_idx, inverse = np.unique(first_idx, return_inverse=True)
    forwarded = records[unique_idx]
    forwarded["start"] = np.arange(len(unique_idx))
    inverse[is_later] = -1
    local_findings = make_records(
        _FINDING_DTYPE, kind=_REPEATED, n_windows=records["n_windows"][is_later]
    )
    return MergedRequests(
        forwarded["key"] >> 32,
        forwarded,
        strings.take(unique_idx),
        inverse,
        local_findings,
    )


def _find_repeated_fragments(
    matcher: Matcher, bucket: int, mail: ReceivedRecords
) -> pa.Table:
    records, senders, strings = mail
    n_windows = records["n_windows"]
    ranks = _position_ranks(records["doc_id"], records["place"])
    is_duplicate = _is_later_occurrence(arrays.factorize(strings), ranks)
    runs = [
        (
            np.flatnonzero(is_duplicate),
            np.zeros(is_duplicate.sum(), np.int64),
            n_windows[is_duplicate],
        )
    ]

    for shard in _shard_candidates(records, np.flatnonzero(~is_duplicate)):
        fragment_idx = np.repeat(shard, n_windows[shard])
        window_idx = arrays.concat_ranges(0, n_windows[shard])
        window_ranks = ranks[fragment_idx] + window_idx * matcher.within_documents
        is_repeated = _is_later_occurrence(
            matcher.window_classes(strings.take(shard)), window_ranks
        )
        packed_positions = fragment_idx[is_repeated] << 32 | window_idx[is_repeated]
        starts, ends = arrays.merge_spans(packed_positions, packed_positions + 1)
        runs.append((starts >> 32, starts & 0xFFFFFFFF, ends - starts))

    fragment_idx, window_offsets, n_repeated = map(np.concatenate, zip(*runs))
    fields = {
        "start": records["start"][fragment_idx],
        "source": window_offsets,
        "n_windows": n_repeated,
    }
    return pack_messages(
        bucket,
        senders[fragment_idx],
        make_records(_FINDING_DTYPE, kind=_REPEATED, **fields),
    )


def _shard_candidates(records: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Group candidates with a repeated anchor into small shards, never splitting an anchor."""
    order, keys = arrays.sort_with_order(records["key"][candidates])
    is_run_start = np.append(arrays.run_start_mask(keys), True)
    has_repeated_anchor = (
        ~(is_run_start[:-1] & is_run_start[1:]) | records["recurs"][candidates[order]]
    )
    selected = candidates[order][has_repeated_anchor]
    bounds = np.append(
        np.flatnonzero(is_run_start[:-1][has_repeated_anchor]), len(selected)
    )
    n_bytes = np.diff(arrays.lengths_to_offsets(records["n_bytes"][selected])[bounds])
    shards = arrays.split_by_size(n_bytes, _MATCH_SHARD_BYTES)
    return [selected[bounds[shard.start] : bounds[shard.stop]] for shard in shards]


def _position_ranks(doc_id: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Return an integer sort key that orders by document ID and then by position."""
    encoded_ids = pa.array(doc_id).dictionary_encode()
    id_ranks = np.argsort(np.argsort(encoded_ids.dictionary.to_numpy()))
    return id_ranks[encoded_ids.indices.to_numpy()] << 32 | place


def _is_later_occurrence(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose rank exceeds the minimum rank of their class."""
    min_ranks = np.full(classes.max(initial=0) + 1, _MAX_DOC_ID)
    np.minimum.at(min_ranks, classes, ranks)
    return ranks > min_ranks[classes]


def _find_first_occurrences(
    classes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per element, the index of an earliest one in its class and whether it ranks later."""
    is_later = _is_later_occurrence(classes, ranks)
    (earliest_idx,) = np.nonzero(~is_later)
    first_by_class = np.zeros(len(classes), dtype=np.int64)
    first_by_class[classes[earliest_idx]] = earliest_idx
    return first_by_class[classes], is_later


def _remove_block_repeats(
    matcher: Matcher, row: pa.Table, messages: pa.Table
) -> pa.Table:
    ((_, docs),) = decode_blocks(row)
    units = matcher.spelling(docs["text"])
    offsets = units.offsets
    starts, ends = _find_repeated_windows(
        unpack_messages(messages, _FINDING_DTYPE).records, offsets[-1]
    )
    doc_bits = (np.searchsorted(offsets, starts, "right") - 1) << 32
    ends += matcher.anchoring.window - 1
    starts, ends = arrays.merge_spans(doc_bits | starts, doc_bits | ends)
    doc_idx = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF

    span_offsets = arrays.lengths_to_offsets(
        np.bincount(doc_idx, minlength=docs.num_rows)
    )
    relative_bounds = [starts - offsets[doc_idx], ends - offsets[doc_idx]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    gap_starts = np.append(offsets[:-1], ends)
    gap_ends = np.append(starts, offsets[1:])
    kept_bytes, gap_offsets = arrays.flatten_bytes(
        units.between(np.sort(gap_starts), np.sort(gap_ends))
    )
    kept_offsets = gap_offsets[span_offsets + np.arange(len(span_offsets))]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_units": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": arrays.to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )


def _find_repeated_windows(
    findings: np.ndarray, n_units: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of positions at which a repeated window starts."""
    is_repeated = np.zeros(n_units, dtype=bool)
    confirmed = findings[findings["kind"] == _REPEATED]
    is_repeated[
        arrays.concat_ranges(
            confirmed["start"] + confirmed["source"], confirmed["n_windows"]
        )
    ] = True
    for kind in (_LIKE_WINDOW, _LIKE_FRAGMENT):
        references = findings[findings["kind"] == kind]
        sources = arrays.concat_ranges(references["source"], references["n_windows"])
        is_repeated[
            arrays.concat_ranges(references["start"], references["n_windows"])
        ] = is_repeated[sources]
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
