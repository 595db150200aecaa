"""Pairwise cosine similarity between sparse matrix rows, computed over their shared features.

The input is a materialized table of cells: ``id``, ``feature``, ``value`` and ``size``, the number
of cells in the row. To compare users, ids are users and features are movies; to compare movies, the
roles are reversed. A self-join on feature would be quadratic in the frequency of the most popular
feature, so each cell is handled by one of three strategies, whose partial sums add up to the exact
result.

Carried features
    Two rows that share k features still share at least one after each excludes its k - 1 most
    frequent features (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). The excluded
    cells are carried with their row and never joined to each other. They are added afterwards to
    the candidate pairs generated by other features, so a feature in every row takes linear time.
Stripes
    A non-hot feature has a short posting list. The list is replicated once to each community of
    rows in which it has members, and pairs are aggregated there without shuffling a row per pair.
Tiles
    The remaining hot features, which are not carried, go through a salted join and are partially
    aggregated before the shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelkin.functions.salting import salt_bucket_count, assign_salt, explode_salts
from reelkin.operators.communities import with_community, with_known_community
from reelkin.operators.grouping import top_k_per_group
from reelkin.operators.partitioning import fan_out_partitions, prepare_for_skew_join
from reelkin.operators.shortlists import (
    ShortlistSpec,
    shortlist_stripes,
    shortlist_sums,
)
from reelkin.sources.workspace import materialize

# Each pair is aggregated under the row that sorts first by (standing, id). Hubs (very long rows)
# sort last so that their many pairs are distributed across the rows they are paired with.
_WANTED, _UNWANTED, _HUB = range(3)

_SUMS = ("n_shared", "product", "own_square", "other_square")
_COMMON = "common_community"

# Index of the first entry in a feature's posting list to pair with the entry at ``place``.
_FIRST_PARTNER = "if(place < n_wanted, place + 1, first_hub)"


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for choosing a strategy. They affect an exact search's cost, not its result.

    A row with more than ``hub_above`` cells is a hub. A feature is hot if it occurs in more than
    ``crowded_above`` rows or in multiple hubs. ``max_carried`` caps the carried cells per row.
    ``community_size`` is the approximate maximum number of cells in a community.
    """

    crowded_above: int = 1_000
    hub_above: int = 10_000
    max_carried: int = 8
    tile_size: int = 256
    community_size: int = 10_000


def pairwise_cosines(
    cells: DataFrame,
    min_shared: int,
    layers: Sequence[str] = ("",),
    wanted: Column | None = None,
    limits: OverlapThresholds = OverlapThresholds(),
    shortlist: int | None = None,
    placed: bool = False,
    communities: DataFrame | None = None,
) -> DataFrame:
    """Return id, other_id, n_shared and similarity for each unordered pair with a defined cosine.

    The cosine is defined if the rows share at least ``min_shared`` features and both norms are
    nonzero.

    To process several variants of a matrix in one pass, list their value column suffixes in
    ``layers``. A value is null where its variant lacks the cell, and the n_shared and similarity
    columns use the same suffixes. If a ``wanted`` predicate is given, pairs in which neither row
    matches it may be omitted.

    If ``shortlist`` is set, the aggregating task emits only about that many top candidates per row.
    This drops low-similarity pairs and a few others, but the returned cosines remain exact. It is
    only supported for a matrix without layers.

    When pairs are aggregated by community, ``placed`` adds the ``community`` of both rows, or null
    if they differ. Pass materialized ``communities`` (id, community) to skip community detection.
    """
    # Short rows have few candidates, so a top pair for the longer row is almost always a top pair
    # for the shorter row too, and one shortlist can serve both.
    wanted_priority = _WANTED + col("size") - limits.hub_above if shortlist else _WANTED
    priority = (
        when(col("size") > limits.hub_above, _HUB)
        .when(lit(True) if wanted is None else wanted, wanted_priority)
        .otherwise(_UNWANTED)
    )
    cells = cells.filter(col("size") >= min_shared).withColumn("standing", priority)
    sums, bundles, most_carried = _compute_partial_sums(
        cells,
        min_shared,
        layers,
        limits,
        shortlist,
        communities,
        is_stored=wanted is None,
    )
    if most_carried:
        sums = _add_carried(sums, bundles, most_carried, layers, min_shared)
    similarities = {f"similarity{layer}": cosine(min_shared, layer) for layer in layers}
    community_cols = (
        [col(_COMMON).alias("community")] if placed and _COMMON in sums.columns else []
    )
    return (
        sums.withColumns(similarities)
        .filter(coalesce(*similarities).isNotNull())
        .select(
            "id",
            "other_id",
            *(f"n_shared{layer}" for layer in layers),
            *similarities,
            *community_cols,
        )
    )


def find_row_communities(
    cells: DataFrame, min_shared: int, limits: OverlapThresholds = OverlapThresholds()
) -> DataFrame | None:
    """Return materialized ``communities`` for ``pairwise_cosines``, or None if it needs none."""
    cells = cells.filter(col("size") >= min_shared)
    hot_features = _collect_hot_features(cells, min_shared, limits)
    if hot_features is None:
        return None
    row_communities = _assign_row_communities(
        cells, col("feature").isin(hot_features), [], limits, None
    )
    return row_communities.select("id", "community")


def cosine_sums(own: str, other: str) -> list[Column]:
    """Return the aggregates required by ``cosine``, for rows containing both sides' values."""
    return [
        expr(f"sum({term}) AS {name}") for name, term in zip(_SUMS, _terms(own, other))
    ]


def cosine(min_shared: int, layer: str = "") -> Column:
    """Compute the cosine from its sums; null if too few features are shared or a norm is zero."""
    n_shared, product, own_square, other_square = (col(name + layer) for name in _SUMS)
    is_defined = (n_shared >= min_shared) & (own_square > 0) & (other_square > 0)
    return when(is_defined, product / sqrt(own_square * other_square))


def _find_hot_features(cells: DataFrame, limits: OverlapThresholds) -> DataFrame:
    feature_counts = cells.groupBy("feature").agg(
        expr("count(*) AS n_members"),
        expr(f"count_if(size > {limits.hub_above}) AS n_hubs"),
    )
    return feature_counts.filter(f"n_members > {limits.crowded_above} OR n_hubs > 1")


def _collect_hot_features(
    cells: DataFrame, min_shared: int, limits: OverlapThresholds
) -> list | None:
    """Collect the hot features if every row can carry them all (the usual case), else None."""
    carry_limit = min(min_shared - 1, limits.max_carried)
    hot_features = _find_hot_features(cells, limits).take(carry_limit + 1)
    return (
        [row.feature for row in hot_features]
        if len(hot_features) <= carry_limit
        else None
    )


def _compute_partial_sums(
    cells: DataFrame,
    min_shared: int,
    layers: Sequence[str],
    limits: OverlapThresholds,
    shortlist: int | None,
    communities: DataFrame | None,
    is_stored: bool,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return per-pair sums over stripes and tiles, the carried maps, and the maximum map size.

    The maps come from ``_build_carried_maps``, and are None if the sums already include both rows'
    carried values.
    """
    n_partitions = fan_out_partitions(cells)
    hot_features = _collect_hot_features(cells, min_shared, limits)
    if hot_features is not None:
        is_hot = col("feature").isin(hot_features)
        if shortlist:
            community_cells = _assign_cell_communities(
                cells, is_hot, [], limits, communities
            )
            stripes = _build_stripes(community_cells, layers, n_partitions).drop(
                "later_community"
            )
            sums = shortlist_stripes(
                stripes, ShortlistSpec(shortlist, min_shared, len(hot_features))
            )
            return (
                sums,
                _build_carried_maps(cells.filter(is_hot), layers),
                len(hot_features),
            )
        community_cells = _assign_cell_communities(
            cells, is_hot, _carried_values(hot_features, layers), limits, communities
        )
        # Each layer adds aggregate columns, so fewer pairs fit in a task.
        stripes = _build_stripes(
            community_cells, layers, n_partitions * math.ceil(len(layers) / 2)
        )
        return _sum_pair_terms(_striped_terms(stripes, layers)), None, len(hot_features)
    carry_limit = min(min_shared - 1, limits.max_carried)
    # Only this path evaluates the ``wanted`` predicate repeatedly, and doing so may involve a join.
    cells = cells if is_stored else materialize(cells)
    hot_features_df = materialize(_find_hot_features(cells, limits))
    hot_cells = cells.join(hot_features_df, "feature")
    carried = top_k_per_group(
        hot_cells, "id", [desc("n_members"), "feature"], carry_limit
    )
    bundles = materialize(_build_carried_maps(carried, layers))
    tile_sums = _sum_pair_terms(
        _tiled_terms(hot_cells, bundles, layers, limits.tile_size, n_partitions)
    )
    stripes = _build_stripes(
        cells.join(hot_features_df, "feature", "left_anti"), layers, n_partitions
    )
    stripe_terms = _striped_terms(stripes, layers)
    sums = _sum_pair_terms(
        stripe_terms.unionByName(tile_sums.repartition(n_partitions, "id"))
    )
    if shortlist:
        sums = shortlist_sums(sums, ShortlistSpec(shortlist, min_shared, carry_limit))
    return sums, bundles, carry_limit


def _terms(own: str, other: str) -> list[str]:
    """Return SQL for a feature's contribution to each of ``_SUMS``; 0 unless both rows have it."""
    terms = ("1", f"{own} * {other}", f"{own} * {own}", f"{other} * {other}")
    return [f"if({own} IS NULL OR {other} IS NULL, 0, {term})" for term in terms]


def _select_terms(matches: DataFrame, layers: Sequence[str]) -> DataFrame:
    return matches.selectExpr(
        "id",
        "other_id",
        *_passthrough_columns(matches),
        *(
            f"{term} AS {name}{layer}"
            for layer in layers
            for name, term in zip(_SUMS, _terms(f"value{layer}", f"other_value{layer}"))
        ),
    )


def _passthrough_columns(df: DataFrame) -> list[str]:
    """Return the ``_assign_cell_communities`` columns propagated with a row's cells and terms."""
    prefixes = ("community", _COMMON, "carried_", "other_carried_")
    return [name for name in df.columns if name.startswith(prefixes)]


def _sum_pair_terms(terms: DataFrame) -> DataFrame:
    pair_keys = [
        name for name in ("community", "id", "other_id") if name in terms.columns
    ]
    passthrough_cols = _passthrough_columns(terms)
    agg_exprs = (
        (F.max if name in passthrough_cols else F.sum)(name).alias(name)
        for name in terms.columns
        if name not in pair_keys
    )
    return terms.groupBy(pair_keys).agg(*agg_exprs).drop("community")


def _with_other_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _build_carried_maps(carried: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Collect each row's carried cells into a ``bundle`` map from feature to values."""
    entry = struct("feature", struct(*(f"value{layer}" for layer in layers)))
    carried_map = map_from_entries(collect_list(entry))
    return carried.groupBy("id").agg(carried_map.alias("bundle"))


def _carried_values(features: Sequence, layers: Sequence[str]) -> list[Column]:
    """Return aggregates that pivot a row's values for ``features`` into columns, null if absent."""
    return [
        F.max(when(col("feature") == feature, col(f"value{layer}"))).alias(
            f"carried_{slot}{layer}"
        )
        for slot, feature in enumerate(features)
        for layer in layers
    ]


def _assign_cell_communities(
    cells: DataFrame,
    is_hot: Column,
    carried: Sequence[Column],
    limits: OverlapThresholds,
    communities: DataFrame | None,
) -> DataFrame:
    """Return the non-hot cells with their row's ``community`` and ``_carried_values``."""
    row_communities = _assign_row_communities(
        cells, is_hot, carried, limits, communities
    )
    return cells.filter(~is_hot).join(row_communities.drop("size"), "id")


def _assign_row_communities(
    cells: DataFrame,
    is_hot: Column,
    carried: Sequence[Column],
    limits: OverlapThresholds,
    communities: DataFrame | None,
) -> DataFrame:
    rows = cells.groupBy("id").agg(count("*").alias("size"), *carried)
    if communities is not None:
        return with_known_community(rows, communities, limits.community_size)
    edges = cells.filter(~is_hot & (col("size") <= limits.hub_above)).select(
        "id", "feature"
    )
    return with_community(rows, edges, limits.community_size)


def _replicate_to_communities(posting_lists: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each posting list per community in it, sliced from that community's first entry."""
    array_cols = [name for name in posting_lists.columns if name.startswith("all_")]
    communities = explode(expr("array_distinct(slice(all_community, 1, first_hub))"))
    return (
        posting_lists.withColumn("community", communities)
        .withColumn("place", expr("int(array_position(all_community, community)) - 1"))
        .filter(f"{_FIRST_PARTNER} < size(all_id)")
        .selectExpr(
            "community",
            *(f"{name} - place AS {name}" for name in ("n_wanted", "first_hub")),
            *(
                f"slice({name}, place + 1, size({name})) AS {name}"
                for name in array_cols
            ),
        )
        .repartition(n_partitions, "community")
    )


def _build_stripes(
    non_hot_cells: DataFrame, layers: Sequence[str], n_partitions: int
) -> DataFrame:
    """Attach to each non-hot cell the later entries of its posting list, colocated by row.

    If the cells come from ``_assign_cell_communities``, the posting lists are shuffled before they
    are sliced into stripes.
    """
    has_community = "community" in non_hot_cells.columns
    value_cols = [
        *(f"value{layer}" for layer in layers),
        *_passthrough_columns(non_hot_cells.drop("community")),
    ]
    fields = ["id", *value_cols]
    posting_fields = [*fields, "community"] if has_community else fields
    posting_lists = (
        non_hot_cells.repartition(n_partitions, "feature")
        .groupBy("feature")
        .agg(
            sort_array(collect_list(struct("standing", *posting_fields))).alias(
                "members"
            ),
            count_if(col("standing") <= _WANTED).cast("int").alias("n_wanted"),
            count_if(col("standing") != _HUB).cast("int").alias("first_hub"),
        )
        .selectExpr(
            "n_wanted",
            "first_hub",
            *(f"members.{f} AS all_{f}" for f in posting_fields),
        )
    )
    if has_community:
        posting_lists = _replicate_to_communities(posting_lists, n_partitions)
    postings = posting_lists.selectExpr(
        "*", "posexplode(slice(all_id, 1, first_hub)) AS (place, id)"
    )
    if has_community:
        postings = postings.filter("all_community[place] = community")
    stripes = (
        postings.withColumn("skipped", expr(_FIRST_PARTNER))
        .filter("skipped < size(all_id)")
        .selectExpr(
            "id",
            *_passthrough_columns(postings),
            *(f"all_{name}[place] AS {name}" for name in value_cols),
            *(
                f"slice(all_{f}, skipped + 1, size(all_id)) AS later_{f}"
                for f in posting_fields
            ),
        )
    )
    colocated = stripes if has_community else stripes.repartition(n_partitions, "id")
    return colocated.sortWithinPartitions("id")


def _striped_terms(stripes: DataFrame, layers: Sequence[str]) -> DataFrame:
    matches = stripes.selectExpr("*", "posexplode(later_id) AS (place, other_id)")
    value_cols = [
        *(f"value{layer}" for layer in layers),
        *_passthrough_columns(stripes.drop("community")),
    ]
    select_exprs = [f"later_{name}[place] AS other_{name}" for name in value_cols]
    if "community" in stripes.columns:
        select_exprs.append(
            f"if(later_community[place] = community, community, NULL) AS {_COMMON}"
        )
    return _select_terms(matches.selectExpr("*", *select_exprs), layers)


def _tiled_terms(
    hot_cells: DataFrame,
    bundles: DataFrame,
    layers: Sequence[str],
    tile_size: int,
    n_partitions: int,
) -> DataFrame:
    """Compute the terms for pairs of hot-feature cells in which at least one is not carried."""
    fields = ["id", *(f"value{layer}" for layer in layers)]
    tile_keys = ["feature", "block"]
    n_blocks = salt_bucket_count(col("n_members"), tile_size)
    is_carried = expr("bundle IS NOT NULL AND map_contains_key(bundle, feature)")
    hot_cells = hot_cells.join(bundles, "id", "left").withColumn("carried", is_carried)
    left = hot_cells.filter(~col("carried")).select(
        "feature", explode_salts(n_blocks).alias("block"), "standing", *fields
    )
    right = hot_cells.select(
        "feature",
        assign_salt("id", n_blocks).alias("block"),
        "carried",
        "standing",
        *fields,
    )
    right = _with_other_prefix(right, ["carried", "standing", *fields])
    left_sorts_first = "(standing, id) < (other_standing, other_id)"
    matches = (
        left.repartition(n_partitions, *tile_keys)
        .join(right.repartition(n_partitions, *tile_keys), tile_keys)
        .filter(f"other_carried OR {left_sorts_first}")
        .filter(f"standing != {_UNWANTED} OR other_standing != {_UNWANTED}")
        .selectExpr(
            *(f"if({left_sorts_first}, {f}, other_{f}) AS {f}" for f in fields),
            *(f"if({left_sorts_first}, other_{f}, {f}) AS other_{f}" for f in fields),
        )
    )
    return _select_terms(matches, layers)


def _can_reach_min_shared_sql(
    layers: Sequence[str], min_shared: int, n_extra: int | str
) -> str:
    """Return SQL testing whether ``n_extra`` more features reach ``min_shared`` in any layer."""
    return " OR ".join(
        f"n_shared{layer} + {n_extra} >= {min_shared}" for layer in layers
    )


def _join_carried_values(
    sums: DataFrame,
    bundles: DataFrame,
    slots: range,
    layers: Sequence[str],
    min_shared: int,
) -> DataFrame:
    """Join both rows' values for the features carried by the first row of each pair."""
    sql_templates = {
        "carried": "get(map_values(bundle), {})",
        "other_carried": "try_element_at(other_bundle, get(map_keys(bundle), {}))",
    }
    lookups = {
        f"{side}_{slot}": sql.format(slot)
        for side, sql in sql_templates.items()
        for slot in slots
    }
    return (
        sums.join(bundles, "id", "left")
        .filter(
            _can_reach_min_shared_sql(
                layers, min_shared, "nvl2(bundle, size(bundle), 0)"
            )
        )
        .join(
            prepare_for_skew_join(_with_other_prefix(bundles, bundles.columns)),
            "other_id",
            "left",
        )
        .selectExpr(
            *sums.columns, *(f"{sql} AS all_{name}" for name, sql in lookups.items())
        )
        .selectExpr(
            *sums.columns,
            *(
                f"all_{name}.value{layer} AS {name}{layer}"
                for name in lookups
                for layer in layers
            ),
        )
    )


def _add_carried(
    sums: DataFrame,
    bundles: DataFrame | None,
    most_carried: int,
    layers: Sequence[str],
    min_shared: int,
) -> DataFrame:
    """Add features carried by both rows to the sums of pairs that can reach ``min_shared``."""
    slots = range(most_carried)
    candidates = sums.filter(
        _can_reach_min_shared_sql(layers, min_shared, most_carried)
    )
    if bundles is not None:
        candidates = _join_carried_values(
            candidates, bundles, slots, layers, min_shared
        )
    totals = []
    for layer in layers:
        terms_by_slot = [
            _terms(f"carried_{s}{layer}", f"other_carried_{s}{layer}") for s in slots
        ]
        for name, *terms in zip(_SUMS, *terms_by_slot):
            totals.append(sum(map(expr, terms), col(name + layer)).alias(name + layer))
    community_cols = [_COMMON] if _COMMON in sums.columns else []
    # Use a generator so Spark does not duplicate these long expressions in downstream filters.
    return candidates.select(
        "id", "other_id", *community_cols, inline(array(struct(*totals)))
    )
