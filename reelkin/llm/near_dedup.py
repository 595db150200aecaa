"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Exact duplicates collapse into one node, which gets the LSH bands of its BagMinHash signature.
2. The lowest node in an LSH bucket is its pivot. A pivot's buckets together form a candidate group.
3. Groups are split into chunks of bounded size. Each task verifies the multiset overlaps in one
   chunk and emits a spanning forest rather than all pairs. Connected components give the clusters.
4. If a multi-chunk group still contains several clusters, its chunks are compared with each other.
   This skips pairs within the group's largest cluster, and texts that share too little with any
   other cluster to match, so the cost stays linear for both mass duplicates and boilerplate.
   Heavily overlapping groups, such as pages generated from one template, are merged first.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelkin.functions.arrow import Batches, map_batches, map_groups, to_lists
from reelkin.functions.salting import salt_bucket_count
from reelkin.llm.arrays import factorize
from reelkin.llm.bag_minhash import (
    Bags,
    compute_band_hashes,
    compute_signatures,
    similarities,
)
from reelkin.llm.blocks import (
    ADDRESS_KEY,
    MESSAGE_SCHEMA,
    bucket_count,
    unpack_messages,
    make_records,
    pack_messages,
)
from reelkin.llm.corpus import select_id_and_text, stage, text_or_empty
from reelkin.llm.sieve import split_by_bloom_filter
from reelkin.llm.texts import split_batches_by_bytes
from reelkin.operators.graph import connected_components, min_component_labels
from reelkin.operators.partitioning import prepare_for_skew_join

_IDENTITY = ["digest", "spread"]
_LINK_SCHEMA = "a bigint, b bigint"
_SIGNED_BYTES = 2**17

# Fixed overhead added to each text's byte size, which also bounds the number of texts per chunk.
_BASE_WEIGHT = 2048

# A shingle found in more texts of a batch than this is emitted once, with no cluster label.
_MAX_HOLDERS = 8
_HOLDER = np.dtype([("shingle", "<u8"), ("label", "<i8"), ("node", "<i8")])


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    With the defaults, LSH misses a pair exactly at the threshold with probability 1 in 20 million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 4
    chunk_bytes: int = 2**21


def cluster_near_duplicates(
    docs: DataFrame, likeness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return doc_id, ``class_id`` (the lowest id in the cluster) and ``keep`` for each document.

    A cluster is a connected component of matching texts. Exactly one row per cluster is kept: the
    one with the lowest id. Texts are split on ASCII whitespace and A-Z is lowercased. Texts shorter
    than a shingle match only if their words are equal, so null, empty and blank texts form one
    cluster. Long texts are not truncated. Repeated rows count as duplicates, and null ids sort
    last. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, likeness).select(
        "doc_id", "class_id", "keep"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with their original columns."""
    keep_flags = stage(
        _assign_duplicate_classes(docs, likeness).select(*_IDENTITY, "keep")
    )
    candidates, unique_docs = split_by_bloom_filter(
        _with_row_key(docs), keep_flags.filter("NOT keep").drop("keep")
    )
    deduplicated = candidates.dropDuplicates(_IDENTITY).join(
        keep_flags.filter("keep"), _IDENTITY, "left_semi"
    )
    return unique_docs.unionByName(deduplicated).select("doc.*")


def _row_key_columns() -> list[Column]:
    """Return a row's join key columns. The id hash salts large duplicate groups to avoid skew."""
    digest = unhex(sha2(text_or_empty(), 256))
    return [
        digest.alias("digest"),
        xxhash64(col("doc_id").cast("long")).alias("spread"),
    ]


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(*_row_key_columns(), struct("*").alias("doc"))


def _assign_duplicate_classes(docs: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    docs = select_id_and_text(docs)
    hashed_docs = map_batches(
        docs.select("*", *_row_key_columns()),
        partial(_compute_lsh_bands, likeness),
        "doc_id bigint, digest binary, spread bigint, weight bigint, n_shingles bigint, "
        "bands array<bigint>",
    )
    rows = stage(hashed_docs.withColumn("node", monotonically_increasing_id()))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    first_row = min_by(struct(*rows.columns), sort_key).alias("first")
    nodes = stage(rows.groupBy("digest").agg(first_row).select("first.*"))

    candidate_groups = _build_candidate_groups(nodes, likeness)
    candidate_keys = stage(
        nodes.join(candidate_groups, "node", "semi").select(
            *_IDENTITY, "node", "n_shingles"
        )
    )
    candidates, _ = split_by_bloom_filter(
        _with_row_key(docs), candidate_keys.select(_IDENTITY)
    )
    texts = candidates.dropDuplicates(_IDENTITY).join(candidate_keys, _IDENTITY)
    labels = _label_connected_components(
        candidate_groups,
        stage(texts.select("node", "n_shingles", "doc.text")),
        likeness,
    )

    labelled = stage(
        _with_labels(nodes, labels).select("digest", "label", sort_key.alias("own"))
    )
    representatives = labelled.groupBy("label").agg(F.min("own").alias("first"))
    return rows.join(
        labelled.join(prepare_for_skew_join(representatives), "label"), "digest"
    ).select(
        *_IDENTITY,
        "doc_id",
        col("first.doc_id").alias("class_id"),
        (col("node") == col("first.node")).alias("keep"),
    )


def _build_candidate_groups(nodes: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Return pivot, node, weight and the group's n_chunks for nodes that share an LSH bucket."""
    entries = nodes.select("node", "weight", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    members = entries.join(prepare_for_skew_join(buckets.filter("n > 1")), "bucket")
    members = stage(members.select("pivot", "node", "weight").distinct())
    n_chunks = _n_chunks(F.sum("weight"), count("*"), likeness.chunk_bytes).alias(
        "n_chunks"
    )
    return stage(
        members.join(
            prepare_for_skew_join(members.groupBy("pivot").agg(n_chunks)), "pivot"
        )
    )


def _label_connected_components(
    candidate_groups: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Assign each matched node a label that uniquely identifies its cluster."""

    def find_components(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.join(texts, "node").select("pivot", "tile", "label", "text")
        edges = map_groups(
            tile_texts, ["pivot", "tile"], partial(_verify_tile, likeness), _LINK_SCHEMA
        )
        return connected_components(stage(edges))

    pivot_chunks = when(col("node") == col("pivot"), expr("sequence(0L, n_chunks - 1)"))
    tile = explode(pivot_chunks.otherwise(array(_chunk_id(col("n_chunks")))))
    labels = find_components(
        candidate_groups.select("*", col("node").alias("label"), tile.alias("tile"))
    )

    multi_chunk_groups = _with_labels(candidate_groups.filter("n_chunks > 1"), labels)
    mixed_flags = multi_chunk_groups.groupBy("pivot").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    unresolved = stage(
        multi_chunk_groups.join(
            prepare_for_skew_join(mixed_flags.filter("is_mixed")), "pivot", "left_semi"
        )
    )
    (total_weight,) = unresolved.agg(F.sum("weight")).first()
    if not total_weight:
        return labels
    matchable = stage(
        unresolved.join(
            _find_unmatchable_nodes(unresolved, texts, total_weight, likeness),
            "node",
            "anti",
        )
    )
    merged_labels = find_components(
        _build_cross_chunk_tiles(_united(matchable), likeness.chunk_bytes)
    )
    relabelled = labels.join(
        merged_labels.toDF("label", "merged"), "label", "left"
    ).selectExpr("node", "coalesce(merged, label) AS label")
    return relabelled.unionByName(merged_labels.join(labels, "node", "anti"))


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _n_chunks(weight: Column, n_texts: Column, chunk_bytes: int) -> Column:
    """Return the chunk count, capped at the number of texts because a text is never split."""
    return least(salt_bucket_count(weight, chunk_bytes), n_texts)


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("pivot", "node"), n_chunks)


def _find_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, weight: int, likeness: NearDedupConfig
) -> DataFrame:
    """Return the nodes that share too few shingles with other clusters to reach the threshold."""
    candidates = texts.join(members.select("node", "label").distinct(), "node")
    emit_shingles = partial(_shuffle_shingles, likeness, bucket_count(weight))
    shingle_messages = map_batches(candidates, emit_shingles, MESSAGE_SCHEMA)
    exclusive_counts = map_groups(
        shingle_messages,
        ADDRESS_KEY,
        _count_exclusive_shingles,
        "node bigint, n bigint",
    )
    totals = (
        exclusive_counts.groupBy("node").agg(F.sum("n").alias("n")).join(texts, "node")
    )
    return totals.filter(expr("(n_shingles - n) / n_shingles") < likeness.threshold)


def _united(members: DataFrame) -> DataFrame:
    """Merge each connected set of candidate groups if that leaves fewer pairs to compare.

    Otherwise the same pairs would be compared again in every band's group.
    """
    components = connected_components(members.selectExpr("pivot AS a", "node AS b"))
    members = members.join(components.toDF("node", "family"), "node", "left")
    members = stage(members.withColumn("family", coalesce("family", "pivot")))
    pairwise_cost = F.pow(F.sum("weight"), 2)
    group_costs = members.groupBy("family", "pivot").agg(pairwise_cost.alias("apart"))
    nodes = members.select("family", "node", "weight").distinct()
    component_costs = (
        group_costs.groupBy("family")
        .agg(F.sum("apart").alias("apart"))
        .join(nodes.groupBy("family").agg(pairwise_cost.alias("together")), "family")
    )
    pivot = expr("if(together < apart, family, pivot) AS pivot")
    members_with_costs = members.join(prepare_for_skew_join(component_costs), "family")
    return stage(members_with_costs.select(pivot, "node", "label", "weight").distinct())


def _build_cross_chunk_tiles(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Pair each non-core chunk with every later chunk. The core (largest) cluster's chunks come last."""
    cluster_sizes = members.groupBy("pivot", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    core = F.max(struct("weight", "label", "n"))
    layouts = cluster_sizes.groupBy("pivot").agg(
        core.label.alias("core"),
        _n_chunks(
            F.sum("weight") - core.weight, F.sum("n") - core.n, chunk_bytes
        ).alias("n_stray"),
        _n_chunks(core.weight, core.n, chunk_bytes).alias("n_core"),
    )
    n_non_core = col("n_stray")
    n_core = col("n_core")
    is_non_core = col("label") != col("core")
    own_chunk = when(is_non_core, _chunk_id(n_non_core)).otherwise(
        n_non_core + _chunk_id(n_core)
    )
    paired_chunks = sequence(
        lit(0), when(is_non_core, n_non_core + n_core).otherwise(n_non_core) - 1
    )
    return (
        members.join(prepare_for_skew_join(layouts.filter("n_stray > 0")), "pivot")
        .select(
            "pivot",
            "node",
            "label",
            own_chunk.alias("own"),
            explode(paired_chunks).alias("other"),
        )
        .withColumn(
            "tile", shiftleft(least("own", "other"), 32) + greatest("own", "other")
        )
    )


def _compute_lsh_bands(likeness: NearDedupConfig, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _SIGNED_BYTES):
        bags = Bags.of(batch["text"], likeness.shingle_words)
        signatures = compute_signatures(bags, likeness.n_bands * likeness.band_size)
        n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *_IDENTITY)},
                "weight": n_bytes + _BASE_WEIGHT,
                "n_shingles": bags.sizes,
                "bands": to_lists(compute_band_hashes(signatures, likeness.n_bands)),
            }
        )


def _verify_tile(likeness: NearDedupConfig, tile: pa.Table) -> pa.Table:
    """Return edges from each label in a tile to the lowest label reachable via verified pairs."""
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    is_match = (
        similarities(Bags.of(tile["text"], likeness.shingle_words))
        >= likeness.threshold
    )
    roots = labels[
        min_component_labels(
            len(labels), label_indices[np.stack(np.nonzero(np.triu(is_match, 1)))]
        )
    ]
    return pa.table({"a": roots[roots != labels], "b": labels[roots != labels]})


def _shuffle_shingles(
    likeness: NearDedupConfig, n_buckets: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches):
        shingles, text_indices = Bags.of(
            batch["text"], likeness.shingle_words
        ).occurrences()
        codes = factorize(shingles)
        is_rare = np.bincount(codes)[codes] <= _MAX_HOLDERS
        node_columns = {
            name: batch[name].to_numpy()[text_indices[is_rare]]
            for name in ("label", "node")
        }
        rare_records = make_records(_HOLDER, shingle=shingles[is_rare], **node_columns)
        common_records = make_records(
            _HOLDER, shingle=np.unique(shingles[~is_rare]), label=-1, node=-1
        )
        records = np.concatenate([rare_records, common_records])
        yield from pack_messages(
            0, records["shingle"] % n_buckets, records
        ).to_batches()


def _count_exclusive_shingles(messages: pa.Table) -> pa.Table:
    """Count, per node, the shingles in a bucket that occur only in that node's cluster."""
    records = unpack_messages(messages, _HOLDER).records
    shingle_codes = factorize(records["shingle"].copy())
    reference_label = np.zeros(len(records), np.int64)
    is_shared = np.zeros(len(records), bool)
    reference_label[shingle_codes] = records["label"]
    is_shared[shingle_codes[records["label"] != reference_label[shingle_codes]]] = True
    nodes, counts = np.unique(
        records["node"][~is_shared[shingle_codes]], return_counts=True
    )
    return pa.table({"node": nodes, "n": counts})
