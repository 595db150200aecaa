"""Exact inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards, and each shard is sorted once along every dimension. Queries
are partitioned into blocks, so a task processes one bounded (shard, block) tile and scans the
sorted lists for many queries at once. The global top k is a subset of the per-shard top k results.
"""

import io
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    transform,
    when,
)

from reelkin.functions.arrow import map_cogroups, map_groups
from reelkin.functions.salting import assign_salt, explode_salts
from reelkin.llm.corpus import stage

SCALE = 1024
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096

# Integer sums below this limit are exact in double precision.
_MAX_EXACT_DOUBLE = 2.0**53
# Scores are clipped to this limit, far beyond 64 bits, so that they convert to finite doubles.
_SCORE_INFINITY = 2**1_000
_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "vec_id", "score", "sign"], pa.int64())
)


def top_k_search(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = SCALE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` other rows for each ``is_query`` row: query_id, rank, vec_id and score.

    Each component x of ``embedding`` is quantized to ``floor(scale * x)``, so scores are exact
    integers. Ties are broken by ascending ``vec_id``. Duplicate rows can match each other, and
    shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Vectors of any magnitude are supported; an error is raised only if a
    top-k score overflows 64 bits. Empty input returns no rows. Other columns are ignored.
    """
    vectors = stage(_quantize_embeddings(embeddings, is_query, scale))
    n_rows, n_queries = vectors.agg(count("*"), count_if("is_query")).first()
    n_shards = max(math.ceil(n_rows / shard_rows), 1)
    n_blocks = max(math.ceil(n_queries / block_queries), 1)

    tile_key = ["shard", "block"]
    sharded_vectors = vectors.drop("is_query").withColumn(
        "shard", assign_salt("row", lit(n_shards))
    )
    # Cogroup keys only match if they have the same type on both sides.
    shards = map_groups(
        sharded_vectors, ["shard"], _sort_shard, "shard int, arrays binary"
    )
    candidates = stage(shards).withColumn("block", explode_salts(lit(n_blocks)))
    queries = vectors.filter("is_query").selectExpr(
        "row AS query_row", "vec_id AS query_id", "vector AS query"
    )
    queries = queries.withColumn("block", assign_salt("query_row", lit(n_blocks)))
    queries = queries.withColumn("shard", explode_salts(lit(n_shards)))
    shard_hits = map_cogroups(
        queries,
        candidates,
        tile_key,
        partial(_search_tile, k),
        "query_row bigint, query_id bigint, vec_id bigint, score bigint, sign bigint",
    )
    overflow_sign = expr("if(score IS NULL, sign, 0)")
    rank_window = Window.partitionBy("query_row").orderBy(
        overflow_sign.desc(), desc("score"), "vec_id"
    )
    overflow_message = format_string(
        "The score of %d and %d exceeds 64 bits.", "query_id", "vec_id"
    )
    score = coalesce("score", raise_error(overflow_message)).alias("score")
    return (
        shard_hits.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


class Hits(NamedTuple):
    """(query, row) pairs with their exact scores, sorted by query and then by descending score."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class SortedLists(NamedTuple):
    """An integer-valued matrix and, for each dimension, its row indices by descending value."""

    matrix: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SortedLists":
        """Build the lists by sorting the matrix along every dimension."""
        lists = np.argsort(-matrix.T, axis=1).astype(np.min_scalar_type(len(matrix)))
        return cls(matrix.astype(float, copy=False), lists)

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[Hits, np.ndarray]:
        """Return each query's top ``k`` rows and the depth to which it scanned the lists.

        ``excluded_rows`` holds each query's own row, which is skipped, or -1 if there is none.
        A list is scanned from the top where the query is positive, and from the bottom where it is
        negative. Rows are scored when first seen. The entries at the current depth give an upper
        bound on the score of any unseen row, so a query stops once that falls below its k-th score.
        """
        queries = queries.astype(float, copy=False)
        n_rows = len(self.matrix)
        hits = Hits(*np.empty((3, 0), np.int64))
        thresholds = np.full(len(queries), -np.inf)
        depths = np.zeros(len(queries), np.int64)
        active, seen, depth = np.arange(len(queries)), np.zeros(n_rows, bool), 0
        while len(active) and depth < n_rows:
            scan_range = slice(depth, depth := min(2 * depth + k, n_rows))
            active_queries, unseen = queries[active], ~seen
            seen[self.lists[(active_queries > 0).any(axis=0), scan_range]] = True
            seen[self.lists[:, ::-1][(active_queries < 0).any(axis=0), scan_range]] = (
                True
            )
            # An all-zero query scans no list and ties on every row, so always score the first rows.
            seen[: k + 1] = True
            new_rows = np.flatnonzero(seen & unseen)
            query_idx, *scored = self._contenders(
                active_queries, new_rows, k, excluded_rows[active], thresholds[active]
            )
            hits = _top_k_hits(
                Hits(*map(np.append, hits, (active[query_idx], *scored))), k
            )
            is_kth = _ranks_within_query(hits.queries) == k - 1
            thresholds[hits.queries[is_kth]] = np.nextafter(
                hits.scores[is_kth].astype(float), -np.inf
            )

            dimensions = np.arange(len(self.lists))
            top, bottom = (
                self.matrix[self.lists[:, n], dimensions] for n in (depth - 1, -depth)
            )
            terms = active_queries * np.where(active_queries > 0, top, bottom)
            upper_bound = terms.sum(axis=1) + self._slack(np.abs(terms).sum(axis=1))
            depths[active] = depth
            active = active[
                ~(upper_bound <= thresholds[active]) & active_queries.any(axis=1)
            ]
        return hits, depths

    def _contenders(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (query, row) pairs for the top k, with their exact scores.

        Scores are Python integers if doubles could lose precision.
        """
        vectors = self.matrix[rows]
        l1_norms = np.abs(queries).sum(axis=1)
        max_norms = np.abs(vectors).max(axis=1, initial=0)
        is_exact = l1_norms.max() * max_norms.max(initial=0) < _MAX_EXACT_DOUBLE
        error_bound = 0 if is_exact else self._slack(np.outer(l1_norms, max_norms))
        products = queries @ vectors.T
        is_eligible = rows != excluded_rows[:, None]
        if len(rows) > k:
            lower_bounds = np.fmax(
                np.where(is_eligible, products - error_bound, -np.inf), -np.inf
            )
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
            )
        query_idx, row_idx = np.nonzero(
            is_eligible & ~(products + error_bound < thresholds[:, None])
        )

        needs_bigint = l1_norms[query_idx] * max_norms[row_idx] >= _MAX_EXACT_DOUBLE
        scores = np.where(needs_bigint, 0, products[query_idx, row_idx]).astype(
            np.int64
        )
        if needs_bigint.any():
            to_int = np.frompyfunc(int, 1, 1)
            scores = scores.astype(object)
            terms = to_int(queries[query_idx[needs_bigint]]) * to_int(
                vectors[row_idx[needs_bigint]]
            )
            scores[needs_bigint] = np.clip(
                terms.sum(axis=1), -_SCORE_INFINITY, _SCORE_INFINITY
            )
        return query_idx, rows[row_idx], scores

    def _slack(self, magnitudes: np.ndarray) -> np.ndarray:
        """Bound the rounding error of a dot product, given the sum of its terms' magnitudes."""
        relative_error = (len(self.lists) + 2) * np.finfo(float).eps
        return np.where(magnitudes < _MAX_EXACT_DOUBLE, 0, relative_error * magnitudes)


def _ranks_within_query(queries: np.ndarray) -> np.ndarray:
    return np.arange(len(queries)) - np.searchsorted(queries, queries)


def _top_k_hits(hits: Hits, k: int) -> Hits:
    """Return each query's top ``k`` hits by descending score, breaking ties by row index."""
    order = np.lexsort((hits.rows, -hits.scores, hits.queries))
    order = order[_ranks_within_query(hits.queries[order]) < k]
    return Hits(*(column[order] for column in hits))


def _quantize_embeddings(
    embeddings: DataFrame, is_query: Column, scale: int
) -> DataFrame:
    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _MAX_EXACT_DOUBLE, floor(scaled)).otherwise(scaled)

    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long").alias("vec_id"),
        transform("embedding", quantize).alias("vector"),
        is_query.alias("is_query"),
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard by id and serialize its row numbers, ids and ``SortedLists`` into one row."""
    shard = shard.sort_by("vec_id")
    buffer = io.BytesIO()
    width = pc.max(pc.list_value_length(shard["vector"])).as_py()
    lists = SortedLists.of(_to_padded_matrix(shard["vector"], width))
    np.savez(buffer, shard["row"].to_numpy(), shard["vec_id"].to_numpy(), *lists)
    return pa.table({"shard": shard["shard"][:1], "arrays": [buffer.getvalue()]})


def _search_tile(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's top ``k`` rows in the shard.

    A score that overflows 64 bits is returned as null, and only its sign is kept.
    """
    hit_batches = []
    for serialized in shard["arrays"].to_pylist():
        rows, vec_ids, matrix, lists = np.load(io.BytesIO(serialized)).values()
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            excluded_rows = (
                pc.index_in(batch["query_row"], pa.array(rows)).fill_null(-1).to_numpy()
            )
            query_matrix = _to_padded_matrix(batch["query"], matrix.shape[1])
            (query_idx, row_idx, scores), _ = SortedLists(matrix, lists).search(
                query_matrix, k, excluded_rows
            )
            fits_int64 = (scores >= -(2**63)) & (scores < 2**63)
            int64_scores = pa.array(
                np.where(fits_int64, scores, 0).astype(np.int64), mask=~fits_int64
            )
            query_columns = [
                batch[name].take(query_idx) for name in ("query_row", "query_id")
            ]
            columns = [
                *query_columns,
                vec_ids[row_idx],
                int64_scores,
                np.where(scores > 0, 1, -1),
            ]
            hit_batches.append(pa.record_batch(columns, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hit_batches, _HITS_SCHEMA)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating each vector to ``width``.

    Truncation does not affect scores, as the dropped components would be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
