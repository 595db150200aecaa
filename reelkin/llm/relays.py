"""Request/response routing between blocks and hash buckets, with bounded fan-out and fan-in.

The numbers of blocks and buckets both grow with the corpus. An all-to-all shuffle would shrink
messages to single records, and a key present in every block would skew its bucket. So when there
are more buckets than ``fan_out``, requests go through relays. Each relay serves a subset of senders
and a range of buckets, deduplicates their requests, and fans the responses back out.
"""

from collections.abc import Callable
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.functions.arrow import map_cogroups, map_groups
from reelkin.llm.arrays import mix64, concat_ranges
from reelkin.llm.blocks import (
    ADDRESS_KEY,
    MESSAGE_SCHEMA,
    ReceivedRecords,
    unpack_messages,
    pack_messages,
)
from reelkin.llm.corpus import stage

# Up to 32 GB of text needs no relays, and a single relay level handles up to 128 TB.
FAN_OUT = 2**12

# Maps the address of a bucket or relay and its received records to outgoing messages.
RequestHandler = Callable[[int, ReceivedRecords], pa.Table]


class Route(NamedTuple):
    """The bucket count, and the number of buckets per destination at each hop (1 at the last)."""

    n_buckets: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, n_buckets: int, fan_out: int = FAN_OUT) -> "Route":
        """Build the route with the fewest hops that sends at most ``fan_out`` messages per sender."""
        if fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")
        n_hops = next(n for n in count(1) if fan_out**n >= n_buckets)
        branching_factor = next(n for n in count(1) if n**n_hops >= n_buckets)
        return cls(
            n_buckets, tuple(branching_factor**n for n in reversed(range(n_hops)))
        )

    def first_stops(self, block: int, buckets: np.ndarray) -> np.ndarray:
        """Return the first-hop addresses for a block's requests to the given buckets."""
        return _assign_relays(
            mix64(np.array([block], np.uint64)).item(), buckets, self.spans[0]
        )


class MergedRequests(NamedTuple):
    """The deduplicated requests that a relay forwards, each with a bucket and its own request ID.

    ``into`` maps each received request to the index of its merged request, or to -1 if the relay
    resolved it locally. ``settled`` holds the responses to the locally resolved requests, in order.
    """

    buckets: np.ndarray
    records: np.ndarray
    strings: pa.Array | None
    into: np.ndarray
    settled: np.ndarray


class RequestProtocol(NamedTuple):
    """A request type. ``ticket`` names the request ID field, which each response echoes."""

    question_type: np.dtype
    answer_type: np.dtype
    ticket: str
    merge: Callable[[ReceivedRecords], MergedRequests]


def route_requests(
    questions: DataFrame,
    route: Route,
    inquiry: RequestProtocol,
    handler: RequestHandler,
) -> DataFrame:
    """Return the materialized responses of ``handler(bucket, mail)``, addressed to the blocks.

    A request may get any number of responses. A message with a negative address, whether from a
    block or from a bucket, is a side output for the caller and is passed through unchanged.
    """
    relay_inputs = []
    for span in route.spans[1:]:
        relay_inputs.append(stage(questions, "none"))
        forward = partial(
            _handle_messages, inquiry, partial(_forward_requests, inquiry, span)
        )
        questions = map_groups(relay_inputs[-1], ADDRESS_KEY, forward, MESSAGE_SCHEMA)
    responses = map_groups(
        questions,
        ADDRESS_KEY,
        partial(_handle_messages, inquiry, handler),
        MESSAGE_SCHEMA,
    )
    responses = stage(responses, "none")
    for relay_input in reversed(relay_inputs):
        cogroup_inputs = (
            messages.filter("address >= 0") for messages in (relay_input, responses)
        )
        relayed = map_cogroups(
            *cogroup_inputs,
            ADDRESS_KEY,
            partial(_return_responses, inquiry),
            MESSAGE_SCHEMA
        )
        responses = stage(relayed, "none").union(responses.filter("address < 0"))
    return responses


def _assign_relays(sender: int, buckets: np.ndarray, span: int) -> np.ndarray:
    """Assign ``span`` relays per range of ``span`` buckets, so each gets about one bucket's load."""
    return buckets // span * span + sender % span


def _handle_messages(
    inquiry: RequestProtocol, handle: RequestHandler, messages: pa.Table
) -> pa.Table:
    """Call the handler on messages sorted by sender, so a relay's request IDs are deterministic."""
    address = messages["address"][0].as_py()
    if address < 0:
        return messages
    return handle(
        address, unpack_messages(messages.sort_by("sender"), inquiry.question_type)
    )


def _forward_requests(
    inquiry: RequestProtocol, span: int, relay: int, mail: ReceivedRecords
) -> pa.Table:
    merged = inquiry.merge(mail)
    return pack_messages(
        relay,
        _assign_relays(relay, merged.buckets, span),
        merged.records,
        merged.strings,
    )


def _return_responses(
    inquiry: RequestProtocol, questions: pa.Table, replies: pa.Table
) -> pa.Table:
    responses = unpack_messages(replies, inquiry.answer_type).records
    responses = responses[np.argsort(responses[inquiry.ticket], kind="stable")]
    return _handle_messages(
        inquiry, partial(_fan_out_responses, inquiry, responses), questions
    )


def _fan_out_responses(
    inquiry: RequestProtocol, answers: np.ndarray, relay: int, mail: ReceivedRecords
) -> pa.Table:
    merged = inquiry.merge(mail)
    id_field = inquiry.ticket
    forwarded = np.flatnonzero(merged.into >= 0)
    resolved = np.flatnonzero(merged.into < 0)
    forwarded_ids = merged.records[id_field][merged.into[forwarded]]
    starts, ends = (
        np.searchsorted(answers[id_field], forwarded_ids, side)
        for side in ("left", "right")
    )
    request_idx = np.concatenate([np.repeat(forwarded, ends - starts), resolved])
    responses = np.concatenate(
        [answers[concat_ranges(starts, ends - starts)], merged.settled]
    )
    responses[id_field] = mail.records[id_field][request_idx]
    return pack_messages(relay, mail.senders[request_idx], responses)
