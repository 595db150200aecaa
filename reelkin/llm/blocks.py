"""Blocks of whole documents, and batched messages between blocks and hash buckets.

Some operators shuffle a record for every few bytes of text. As individual Spark rows, those would
cost far more than the text itself, so all records with the same sender and destination address are
packed into one row.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from reelkin.functions.arrow import Batches, map_batches
from reelkin.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from reelkin.llm.corpus import stage
from reelkin.llm.texts import BATCH_BYTES, split_batches_by_bytes

MESSAGE_SCHEMA = "address bigint, sender bigint, records binary, strings binary"
ADDRESS_KEY = ["address"]

_TEXT_BYTES_PER_BUCKET = 2**23
_MAX_BLOCKS_PER_BUCKET = 16


class BlockTable(NamedTuple):
    """A materialized table with one row per block: its ``address`` and serialized ``documents``."""

    rows: DataFrame
    n_blocks: int
    n_buckets: int


class ReceivedRecords(NamedTuple):
    """The records received at an address, each with its sender and optional string payload."""

    records: np.ndarray
    senders: np.ndarray
    strings: pa.LargeBinaryArray | None


def write_blocks(docs: DataFrame, block_bytes: int = BATCH_BYTES) -> BlockTable:
    """Write documents as compressed blocks, each holding at most ``block_bytes`` plus one text."""

    def encode_blocks(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            payload = zstandard.compress(sink.getvalue().to_pybytes(), 1)
            yield pa.record_batch(
                {"n_bytes": [batch["text"].nbytes], "documents": [payload]}
            )

    encoded = map_batches(docs, encode_blocks, "n_bytes bigint, documents binary")
    blocks = stage(encoded.withColumn("address", monotonically_increasing_id()), "none")
    n_blocks, n_bytes = blocks.agg(count("*"), F.sum("n_bytes")).first()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        bucket_count(n_bytes), n_blocks // _MAX_BLOCKS_PER_BUCKET, 4 * n_cores
    )
    return BlockTable(blocks.select("address", "documents"), n_blocks, n_buckets)


def bucket_count(n_text_bytes: int | None) -> int:
    """Return the number of hash buckets needed for each bucket's text to fit in one task."""
    return max(math.ceil((n_text_bytes or 0) / _TEXT_BYTES_PER_BUCKET), 1)


def decode_blocks(
    blocks: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the address and the deserialized documents of each block."""
    for address, payload in zip(blocks["address"].to_pylist(), blocks["documents"]):
        yield address, pa.ipc.open_stream(
            zstandard.decompress(payload.as_py())
        ).read_next_batch()


def pack_messages(
    sender: int,
    addresses: np.ndarray,
    records: np.ndarray,
    strings: pa.Array | None = None,
) -> pa.Table:
    """Pack records into one message per address.

    If ``strings`` is given, the records must have an ``n_bytes`` field.
    """
    min_dtype = np.min_scalar_type(-1 - int(np.abs(addresses).max(initial=0)))
    order = np.argsort(addresses.astype(min_dtype), kind="stable")
    addresses = addresses[order]
    records = records.take(order)
    bounds = np.append(np.flatnonzero(run_start_mask(addresses)), len(order))
    packed_strings = pa.nulls(len(bounds) - 1, pa.binary())
    if strings is not None:
        data, offsets = flatten_bytes(strings.take(order))
        records["n_bytes"] = np.diff(offsets)
        packed_strings = _compress_slices(data, offsets[bounds])
    return pa.table(
        {
            "address": addresses[bounds[:-1]].astype(np.int64),
            "sender": np.full(len(bounds) - 1, sender, dtype=np.int64),
            "records": _compress_slices(
                records.view(np.uint8), bounds * records.itemsize
            ),
            "strings": packed_strings,
        }
    )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> ReceivedRecords:
    """Unpack messages into records of the given dtype."""
    payloads = _decompress_column(messages["records"])
    records = np.frombuffer(b"".join(payloads), dtype)
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], dtype=np.int64
    )
    strings = None
    if "n_bytes" in dtype.names:
        data = np.frombuffer(
            b"".join(_decompress_column(messages["strings"])), np.uint8
        )
        strings = to_binary_array(data, lengths_to_offsets(records["n_bytes"]))
    return ReceivedRecords(
        records, np.repeat(messages["sender"].to_numpy(), counts), strings
    )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns or scalars. Omitted fields default to zero."""
    records = np.zeros(np.broadcast(*fields.values()).size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _compress_slices(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(data[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()
    )


def _decompress_column(column: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
