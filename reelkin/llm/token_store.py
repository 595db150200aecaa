"""On-disk storage for a tokenised corpus, entropy-coded in independently decodable blocks.

A store is a directory of three Parquet tables:

``frequencies``  token_id, frequency: the frequency table shared by all blocks.
``blocks``       rANS blocks of whole documents. Files and rows are sorted by ``doc_id``.
``shards``       the starting token offset of each file. Written last, it marks the store complete.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from reelkin.functions.arrow import Batches, map_batches
from reelkin.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from reelkin.llm.corpus import select_id_and_text, stage
from reelkin.llm.rans import EncodedBlock, RansCoder, normalize_frequencies
from reelkin.llm.texts import split_batches_by_bytes
from reelkin.llm.tokenizing import DocumentEncoder
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import scratch_scope

BLOCK_TOKENS = 2**20

_BLOCK_SCHEMA = (
    "shard bigint, start_in_shard bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "n_symbols bigint, n_lanes bigint, states binary, word_offsets array<bigint>, "
    "checksums array<bigint>, payload binary"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise every document and write the token ids to a new store, sorted by ``doc_id``.

    A null or empty text is encoded as just the end token. Rows are not deduplicated: those with
    the same id are adjacent, and null ids sort last. Documents are never split, so a very long one
    produces an oversized block. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        encoded = map_batches(
            select_id_and_text(docs),
            partial(_tokenize, encoder),
            "doc_id bigint, ids binary",
        )
        tokens = stage(encoded.withColumn("row", monotonically_increasing_id()))
        frequencies = normalize_frequencies(_token_frequencies(tokens, encoder))
        table = pa.table(
            {"token_id": np.arange(encoder.n_ids), "frequency": frequencies}
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

        sort_keys = [col("doc_id").asc_nulls_last(), "row"]
        sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = map_batches(
            sorted_tokens.withColumn("shard", spark_partition_id()),
            partial(_encode_shard, frequencies, encoder.dtype, block_tokens),
            _BLOCK_SCHEMA,
        )
        _shard_start_offsets(write_table(blocks, f"{path}/blocks")).write.parquet(
            f"{path}/shards"
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store in parallel into the columns doc_id, start, n_tokens and ids.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the job with ``CorruptBlockError``.
    """
    table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("token_id")
    shard_starts = dict(spark.read.parquet(f"{path}/shards").collect())
    return map_batches(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks"),
        partial(_decode_blocks, table["frequency"].to_numpy(), shard_starts),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize(encoder: DocumentEncoder, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        ids = to_binary_array(*encoder.encode(batch["text"])).cast(pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _token_frequencies(tokens: DataFrame, encoder: DocumentEncoder) -> np.ndarray:
    """Count the occurrences of each vocabulary id in the corpus."""
    count_fn = partial(_count_ids, encoder.n_ids, encoder.dtype)
    partial_counts = map_batches(
        tokens.select("ids"), count_fn, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(encoder.n_ids, dtype=np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_ids(n_ids: int, dtype: np.dtype, batches: Batches) -> Batches:
    counts = np.zeros(n_ids, dtype=np.int64)
    for batch in split_batches_by_bytes(batches, "ids"):
        counts += np.bincount(
            flatten_bytes(batch["ids"])[0].view(dtype), minlength=n_ids
        )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": seen_ids, "n": counts[seen_ids]})


def _encode_shard(
    frequencies: np.ndarray, dtype: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    coder, start = RansCoder(frequencies), 0
    for batch in split_batches_by_bytes(batches, "ids", block_tokens * dtype.itemsize):
        data, offsets = flatten_bytes(batch["ids"])
        block = coder.encode(data.view(dtype))
        list_offsets = [0, batch.num_rows]
        yield pa.record_batch(
            {
                "shard": [batch["shard"][0].as_py()],
                "start_in_shard": [start],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays(
                    list_offsets, np.diff(offsets) // dtype.itemsize
                ),
                **{name: [value] for name, value in block._asdict().items()},
            }
        )
        start += block.n_symbols


def _shard_start_offsets(blocks: DataFrame) -> DataFrame:
    """Return one row per shard file, with the total number of tokens in the preceding shards."""
    sizes = (
        blocks.groupBy("shard")
        .agg(F.sum("n_symbols").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    starts = pa.table(
        {
            "shard": sizes["shard"],
            "start": lengths_to_offsets(sizes["n"].to_numpy())[:-1],
        }
    )
    return blocks.sparkSession.createDataFrame(starts).coalesce(1)


def _decode_blocks(
    frequencies: np.ndarray, shard_starts: dict[int, int], batches: Batches
) -> Batches:
    coder = RansCoder(frequencies)
    for batch in split_batches_by_bytes(batches, "payload"):
        for row in batch.to_pylist():
            ids = coder.decode(
                EncodedBlock(*(row[name] for name in EncodedBlock._fields))
            )
            offsets = lengths_to_offsets(row["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": shard_starts[row["shard"]]
                    + row["start_in_shard"]
                    + offsets[:-1],
                    "n_tokens": row["lengths"],
                    "ids": to_binary_array(ids, offsets).cast(pa.binary()),
                }
            )
