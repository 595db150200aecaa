"""Exact top-k search by inner product, without scoring every query against every item.

Items are grouped into cells by direction and by length, and cells are cut into shards of bounded
size. The geometry of a cell bounds the best score that a query can find in it (as in Ram and Gray,
KDD 2012). A first pass scores each query against a few promising shards, which tells it a score to
beat. A second pass visits only the cells whose bound is higher. A crowd of identical vectors thus
costs a query one shard, not the whole crowd.

Shards are dealt to racks of bounded size, one for each task. A query is sent once to a rack,
however many of its shards it visits.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    struct,
    when,
)

from reelkin.functions.arrow import Batches, map_batches, to_lists, to_matrix
from reelkin.functions.salting import salt_bucket_count, assign_salt
from reelkin.functions.sampling import uniform_hash
from reelkin.operators.grouping import GroupingSpec, top_k_per_group
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.sources.workspace import materialize

SHARD_SIZE = 2_048

# These constants bound all that is collected and broadcast, whatever the number of items.
_MAX_DIRECTIONS = 8_192
_ADDRESS_STRIDE = 8_209
_SAMPLES_PER_DIRECTION = 16
# Most winners are among the longest items, so the length bands narrow towards the top.
_BAND_QUANTILES = (0.5, 0.75, 0.9, 0.97)

_ITEMS_PER_SHARD_GROUP = 500_000
_FIRST_PASS_CELLS = 4
_QUERIES_PER_PROBE = 1_000
_MAX_MATRIX_ENTRIES = 2_000_000
_SCORE_TOLERANCE = 1e-9

_MATCH_KEY = ["query_id", "item_id"]


@dataclass(frozen=True)
class _CellSummary:
    """The centre of every direction, and the extent of every cell that has items."""

    centers: np.ndarray
    direction: np.ndarray
    band: np.ndarray
    n_items: np.ndarray
    n_shards: np.ndarray
    min_cosine: np.ndarray
    min_length: np.ndarray
    max_length: np.ndarray

    def promising(self, vectors: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Per query and cell: whether it is among the likeliest few, which hold ``depth`` items."""
        likeliest = np.argsort(
            -(vectors @ self.centers.T)[:, self.direction] * self.max_length
        )
        shard_sizes = (self.n_items / self.n_shards)[likeliest]
        needed = np.cumsum(shard_sizes, axis=1) - shard_sizes < 2 * depth[:, None]
        needed[:, :_FIRST_PASS_CELLS] = True
        chosen = np.empty_like(needed)
        np.put_along_axis(chosen, likeliest, needed, axis=1)
        return chosen

    def best_possible(self, vectors: np.ndarray) -> np.ndarray:
        """Per query and cell: a score that no item of the cell can exceed.

        An item lies within a cone around its centre. It also lies beyond the plane halfway between
        that centre and the query's nearest one. Either fact limits its cosine with the query.
        """
        units, lengths = _normalize_vectors(vectors)
        cosines = units @ self.centers.T
        nearest = cosines.argmax(axis=1)
        gaps = np.sqrt(
            np.maximum(2 - 2 * self.centers[nearest] @ self.centers.T, 1e-12)
        )
        to_plane = (cosines.max(axis=1, keepdims=True) - cosines) / gaps

        cosines = cosines[:, self.direction]
        to_rim = cosines * self.min_cosine + _sine_from_cosine(
            cosines
        ) * _sine_from_cosine(self.min_cosine)
        in_cone = np.where(cosines >= self.min_cosine, 1.0, to_rim)
        best = np.minimum(in_cone, _sine_from_cosine(to_plane)[:, self.direction])
        return (
            lengths[:, None]
            * best
            * np.where(best > 0, self.max_length, self.min_length)
        )


@dataclass(frozen=True)
class VectorIndex:
    """Items arranged for search: stored shards, and a broadcast summary of their cells."""

    size: int
    shards: DataFrame
    cells: Broadcast

    @classmethod
    def of(cls, items: DataFrame, size: int, shard_size: int = SHARD_SIZE) -> Self:
        """Index stored rows of item_id and vector, whose vectors have ``size`` entries."""
        centers, band_edges = _fit_cell_layout(items, size)
        placed = materialize(_assign_cells(items, size, centers, band_edges))
        cell = ["direction", "band"]
        extents = materialize(
            placed.groupBy(cell).agg(
                count("*").alias("n_items"),
                salt_bucket_count(count("*"), shard_size).alias("n_shards"),
                F.min("cosine").alias("min_cosine"),
                F.min("length").alias("min_length"),
                F.max("length").alias("max_length"),
            )
        )
        shards = materialize(
            placed.join(extents.select(*cell, "n_shards"), cell)
            .groupBy(*cell, assign_salt("item_id", col("n_shards")).alias("shard"))
            .agg(collect_list(struct("item_id", "vector")).alias("items"))
            .select(
                *cell,
                "shard",
                col("items.item_id").alias("item_ids"),
                flatten("items.vector").alias("item_vectors"),
            )
        )
        summary = extents.toArrow()
        cells = {"centers": centers} | {
            name: summary[name].to_numpy() for name in extents.columns
        }
        return cls(size, shards, items.sparkSession.sparkContext.broadcast(cells))

    def search(self, queries: DataFrame, k: int, excluded: DataFrame) -> DataFrame:
        """The ``k`` best items of each query: query_id, rank, item_id, score. Ties are open.

        ``queries`` has query_id and vector. ``excluded`` lists the pairs of query_id and item_id
        that must not be returned. Both are read several times, so they should be stored.
        """
        # Asking for one more item per exclusion leaves k after the excluded ones are removed.
        n_excluded = excluded.groupBy("query_id").agg(count("*").alias("n_excluded"))
        queries = queries.join(n_excluded, "query_id", "left").select(
            "query_id", "vector", (k + coalesce("n_excluded", lit(0))).alias("depth")
        )

        barred = excluded.select(*_MATCH_KEY, lit(True).alias("barred"))
        by_query = GroupingSpec.of(barred, "query_id")

        def best(matches: DataFrame) -> DataFrame:
            allowed = (
                by_query.colocate(matches.unionByName(barred, allowMissingColumns=True))
                .groupBy(_MATCH_KEY)
                .agg(when(count("barred") == 0, F.max("score")).alias("score"))
                .filter("score IS NOT NULL")
            )
            return top_k_per_group(allowed, "query_id", [desc("score"), "item_id"], k)

        no_score = lit(-math.inf)
        uninformed = queries.withColumn("to_beat", no_score)
        first = materialize(best(self._scan(uninformed, exhaustive=False)))
        kth = first.filter(col("rank") == k).select("query_id", "score")
        informed = queries.join(kth, "query_id", "left").withColumn(
            "to_beat", coalesce(col("score") + _SCORE_TOLERANCE, no_score)
        )
        matches = first.drop("rank").unionByName(self._scan(informed, exhaustive=True))
        return best(matches).select("query_id", "rank", "item_id", "score")

    def _scan(self, queries: DataFrame, exhaustive: bool) -> DataFrame:
        """Send blocks of queries to the racks of the shards they must visit, and score them."""
        size, summary = self.size, self.cells
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_racks = max(
            n_cores, math.ceil(summary.value["n_items"].sum() / _ITEMS_PER_SHARD_GROUP)
        )
        record = np.dtype(
            [
                ("query_id", "i8"),
                ("depth", "i8"),
                ("to_beat", "f8"),
                ("vector", "f8", (size,)),
            ]
        )

        def route(batches: Batches) -> Batches:
            cells = _CellSummary(**summary.value)
            for batch in batches:
                block = np.empty(batch.num_rows, record)
                block["vector"] = to_matrix(batch["vector"], size)
                for name in ("query_id", "depth", "to_beat"):
                    block[name] = batch[name]
                yield from _group_probes(
                    block, *_plan_probes(block, cells, exhaustive), n_racks
                )

        def score(batches: Batches) -> Batches:
            shards = {}
            for batch in batches:
                for address, ids, vectors, block, visitors, visited in zip(
                    *batch.columns
                ):
                    if address.is_valid:
                        matrix = vectors.values.to_numpy().reshape(-1, size)
                        shards[address.as_py()] = ids.values.to_numpy(), matrix
                    else:
                        party = np.frombuffer(block.as_buffer(), record)
                        visits = visitors.values.to_numpy(), visited.values.to_numpy()
                        yield from _score_probe_group(party, *visits, shards)

        n_partitions = fan_out_partitions(queries)
        parties = map_batches(
            queries.select(*record.names).repartition(n_partitions, "query_id"),
            route,
            "rack int, block binary, visitors array<int>, visited array<bigint>",
        )
        address = _shard_address(
            *(col(name).cast("long") for name in ("direction", "band", "shard"))
        )
        shards = self.shards.select(
            address.alias("address"), "item_ids", "item_vectors"
        )
        work = (
            shards.withColumn("rack", (col("address") % n_racks).cast("int"))
            .unionByName(parties, allowMissingColumns=True)
            .repartitionById(n_racks, "rack")
            .sortWithinPartitions(asc_nulls_last("address"))
        )
        return map_batches(
            work.select(
                "address", "item_ids", "item_vectors", "block", "visitors", "visited"
            ),
            score,
            "query_id bigint, item_id bigint, score double",
        )


def _fit_cell_layout(items: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres for about sqrt(n) directions, and the edges of the length bands, from a sample.

    The sample only shapes the cells. A poor one makes the search slower, never wrong.
    """
    n_items = max(1, items.count())
    n_directions = min(_MAX_DIRECTIONS, math.isqrt(n_items))
    n_samples = n_directions * _SAMPLES_PER_DIRECTION
    lot = uniform_hash("item_id")
    drawn = (
        items.filter(lot < n_samples / n_items).orderBy(lot).limit(n_samples).toArrow()
    )
    units, lengths = _normalize_vectors(
        to_matrix(drawn["vector"].combine_chunks(), size)
    )
    units = units[lengths > 0]
    if not len(units):
        return np.eye(1, size), np.empty(0)

    centers = np.unique(units[:n_directions].round(4), axis=0)
    for _ in range(5):
        sums = 1e-6 * centers
        np.add.at(sums, _nearest_center(units, centers), units)
        centers, _ = _normalize_vectors(sums)
    varied = lengths.max() > 1.01 * np.median(lengths)
    return centers, np.quantile(lengths, _BAND_QUANTILES) if varied else np.empty(0)


def _assign_cells(
    items: DataFrame, size: int, centers: np.ndarray, band_edges: np.ndarray
) -> DataFrame:
    """Add each item's direction and band, its cosine with that direction, and its length."""

    def place(batches: Batches) -> Batches:
        for batch in batches:
            units, lengths = _normalize_vectors(to_matrix(batch["vector"], size))
            direction = _nearest_center(units, centers)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "vector": batch["vector"],
                    "direction": direction.astype(np.int32),
                    "band": np.searchsorted(band_edges, lengths).astype(np.int32),
                    "cosine": (units * centers[direction]).sum(axis=1),
                    "length": lengths,
                }
            )

    return map_batches(
        items.select("item_id", "vector"),
        place,
        "item_id bigint, vector array<double>, "
        "direction int, band int, cosine double, length double",
    )


def _shard_address(direction, band, shard):
    """One number for a shard, from 64-bit arrays or columns.

    The stride is a prime, so that the shards of a cell go to different racks.
    """
    return direction + _ADDRESS_STRIDE * (band + _ADDRESS_STRIDE * shard)


def _plan_probes(
    block: np.ndarray, cells: _CellSummary, exhaustive: bool
) -> tuple[np.ndarray, np.ndarray]:
    """For each visit, the query's place in the block and the address of the shard.

    The first pass looks at one shard of a cell, and the ``exhaustive`` one at all of them.
    """
    visitors, visited = [], []
    for numbers in _chunks(np.arange(len(block)), len(cells.direction)):
        chunk = block[numbers]
        if exhaustive:
            chosen = cells.best_possible(chunk["vector"]) > chunk["to_beat"][:, None]
        else:
            chosen = cells.promising(chunk["vector"], chunk["depth"])
        row, cell = np.nonzero(chosen)
        visitors.append(numbers[row])
        visited.append(cell)

    visitors = np.concatenate(visitors)
    cell = np.concatenate(visited)
    n_shards = cells.n_shards[cell] if exhaustive else np.ones_like(cell)
    shard = np.arange(n_shards.sum()) - np.repeat(
        np.cumsum(n_shards) - n_shards, n_shards
    )
    cell = np.repeat(cell, n_shards)
    return np.repeat(visitors, n_shards), _shard_address(
        cells.direction[cell], cells.band[cell], shard
    )


def _group_probes(
    block: np.ndarray, visitors: np.ndarray, visited: np.ndarray, n_racks: int
) -> Batches:
    """A row for each visited rack: its queries, each once, and their visits in order of address."""
    racks = visited % n_racks
    in_order = np.lexsort((visited, racks))
    numbers, starts = np.unique(racks[in_order], return_index=True)
    for rack, visits in zip(numbers, np.split(in_order, starts)[1:]):
        members, places = np.unique(visitors[visits], return_inverse=True)
        yield pa.record_batch(
            {
                "rack": pa.array([rack], pa.int32()),
                "block": pa.array([block[members].tobytes()], pa.binary()),
                "visitors": to_lists(places.astype(np.int32)[None]),
                "visited": to_lists(visited[visits][None]),
            }
        )


def _score_probe_group(
    party: np.ndarray,
    visitors: np.ndarray,
    visited: np.ndarray,
    shards: dict[int, tuple],
) -> Batches:
    """The matches of one row of ``_parties``, scoring a bounded number of queries at a time."""
    place_in_shard = np.arange(len(visited)) - np.searchsorted(visited, visited)
    starts = np.flatnonzero(place_in_shard % _QUERIES_PER_PROBE == 0)
    found = [
        _best_matches(party[members], *shards[address])
        for address, members in zip(
            visited[starts].tolist(), np.split(visitors, starts)[1:]
        )
        if address in shards
    ]
    if found:
        yield pa.record_batch(
            list(map(np.concatenate, zip(*found))), [*_MATCH_KEY, "score"]
        )


def _best_matches(
    block: np.ndarray, item_ids: np.ndarray, item_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``depth`` items of one shard, as far as they exceed its score to beat."""
    scores = block["vector"] @ item_vectors.T
    hopeful = scores.max(axis=1) > block["to_beat"]
    block, scores = block[hopeful], scores[hopeful]
    order = np.argsort(-scores)[:, : block["depth"].max(initial=0)]
    scores = np.take_along_axis(scores, order, axis=1)
    within_depth = np.arange(order.shape[1]) < block["depth"][:, None]
    row, place = np.nonzero(within_depth & (scores > block["to_beat"][:, None]))
    return block["query_id"][row], item_ids[order[row, place]], scores[row, place]


def _chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """The rows in pieces short enough that a matrix of a piece by ``n_columns`` stays small."""
    return np.array_split(rows, 1 + len(rows) * n_columns // _MAX_MATRIX_ENTRIES)


def _nearest_center(units: np.ndarray, centers: np.ndarray) -> np.ndarray:
    chunks = _chunks(units, len(centers))
    return np.concatenate([(chunk @ centers.T).argmax(axis=1) for chunk in chunks])


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths. A zero vector stays zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None], lengths


def _sine_from_cosine(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1 - cosine * cosine, 0.0))
