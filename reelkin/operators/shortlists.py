"""Select each row's top candidate pairs from its stripes, without creating a Spark row per pair.

Most pairs in a sparse matrix share only one or two features and can never qualify. Each task
therefore aggregates the stripes of a few rows at a time as flat arrays and emits only shortlists.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr, when

from reelkin.functions.arrow import Batches, map_batches

_SCHEMA = (
    "id bigint, other_id bigint, n_shared bigint, "
    "product double, own_square double, other_square double"
)

# Sized so that a chunk's terms and their hash tables fit in the CPU cache.
_TERMS_PER_PIECE = 2**15

# A partial cosine is considered reliable once this many features are summed per deferred feature.
_KNOWN_PER_CARRIED = 3


class ShortlistSpec(NamedTuple):
    """Criteria for selecting candidate pairs by their partial cosine similarity.

    Each row keeps its top ``length`` pairs with a positive cosine, plus non-negative pairs with too
    few summed features to rank reliably. Up to ``n_carried`` features per pair are deferred (not
    summed yet). Ranking is dense, so equal cosines share a rank.
    """

    length: int
    min_shared: int
    n_carried: int


def shortlist_stripes(stripes: DataFrame, shortlist: ShortlistSpec) -> DataFrame:
    """Return the shortlisted pairs' sums. A row's stripes must be contiguous in one partition."""
    return map_batches(stripes, partial(_select_from_stripes, shortlist), _SCHEMA)


def shortlist_sums(sums: DataFrame, shortlist: ShortlistSpec) -> DataFrame:
    """Shortlist pre-aggregated pairs, for rows whose candidates may not fit in memory."""
    is_reliable = col("n_shared") >= _KNOWN_PER_CARRIED * shortlist.n_carried
    cosine = expr("try_divide(product, sqrt(own_square * other_square))")
    rank_window = Window.partitionBy("id").orderBy(
        when(is_reliable, cosine).desc_nulls_first()
    )
    return (
        sums.filter(
            f"product >= 0 AND n_shared + {shortlist.n_carried} >= {shortlist.min_shared}"
        )
        .filter(~is_reliable | (col("product") > 0))
        .withColumn("place", dense_rank().over(rank_window))
        .filter(col("place") <= shortlist.length)
        .drop("place")
    )


def _select_from_stripes(shortlist: ShortlistSpec, batches: Batches) -> Batches:
    for stripes in _rebatch_stripes(batches):
        sums = _pair_sums(stripes, shortlist.min_shared - shortlist.n_carried)
        selected = _shortlisted_indices(shortlist, sums)
        yield pa.record_batch({name: values[selected] for name, values in sums.items()})


def _rebatch_stripes(batches: Batches) -> Batches:
    """Rebatch stripes into chunks of about ``_TERMS_PER_PIECE`` terms without splitting an id."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        ids = batch["id"].to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        chunk_ids = batch["later_id"].offsets.to_numpy()[starts] // _TERMS_PER_PIECE
        boundaries = np.union1d(starts[np.diff(chunk_ids, prepend=-1) > 0], starts[-1:])
        yield from (batch[start:end] for start, end in pairwise(boundaries))
        pending = [batch[starts[-1] :]]
    yield from pending


def _pair_sums(stripes: pa.RecordBatch, min_shared: int) -> dict[str, np.ndarray]:
    """Compute the ``_SCHEMA`` columns for pairs that occur in at least ``min_shared`` stripes."""
    lengths = pc.list_value_length(stripes["later_id"]).to_numpy()
    id_codes, ids = _factorize(stripes["id"])
    other_codes, other_ids = _factorize(stripes["later_id"].flatten())
    pair_codes, pair_keys = _factorize(
        np.repeat(id_codes, lengths) * len(other_ids) + other_codes
    )
    n_shared = np.bincount(pair_codes)
    (eligible,) = np.nonzero(n_shared >= min_shared)
    own = np.repeat(stripes["value"].to_numpy(), lengths)
    other = stripes["later_value"].flatten().to_numpy()
    terms = {
        "product": own * other,
        "own_square": own * own,
        "other_square": other * other,
    }
    return {
        "id": ids[pair_keys[eligible] // len(other_ids)],
        "other_id": other_ids[pair_keys[eligible] % len(other_ids)],
        "n_shared": n_shared[eligible],
        **{
            name: np.bincount(pair_codes, term)[eligible]
            for name, term in terms.items()
        },
    }


def _shortlisted_indices(
    shortlist: ShortlistSpec, sums: dict[str, np.ndarray]
) -> np.ndarray:
    """Return the indices of the pairs that are on their row's shortlist."""
    is_reliable = sums["n_shared"] >= _KNOWN_PER_CARRIED * shortlist.n_carried
    product = sums["product"]
    norm = np.sqrt(sums["own_square"] * sums["other_square"])
    scores = np.divide(
        product, norm, out=np.full(len(norm), np.inf), where=is_reliable & (norm > 0)
    )
    (candidates,) = np.nonzero(np.where(is_reliable, product > 0, product >= 0))
    ranked = candidates[np.lexsort((-scores[candidates], sums["id"][candidates]))]
    ids, scores = sums["id"][ranked], scores[ranked]
    running_rank = np.cumsum(scores != np.roll(scores, 1))
    return ranked[
        running_rank - running_rank[np.searchsorted(ids, ids)] < shortlist.length
    ]


def _factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning their integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
