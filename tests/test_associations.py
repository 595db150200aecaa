"""Tests for frequent itemsets and association rules against brute-force enumeration."""

import random
from collections import defaultdict

import pytest

from reelkin.jobs.audience import evaluate_suggestions, mine_validated_rules
from reelkin.operators.associations import (
    RULES_SCHEMA,
    RuleSettings,
    mine_association_rules,
    recommend_from_rules,
)
from reelkin.operators.itemsets import mine_frequent_itemsets
from reelkin.sources.tables import PAIRS_SCHEMA, RATINGS_SCHEMA
from tests.helpers import (
    as_dict,
    assert_close,
    to_rating_rows,
    make_df,
    write_parquet_rows,
)


def reference_frequent_itemsets(likes: set, min_users: int) -> dict:
    """Return the user count of each frequent itemset, keyed by its sorted tuple of movie IDs."""
    users_by_movie = defaultdict(set)
    for user, movie in likes:
        users_by_movie[movie].add(user)
    support, level = {}, {(): {user for user, _ in likes}}
    while level:
        level = {
            (*movies, movie): users & users_by_movie[movie]
            for movies, users in level.items()
            for movie in users_by_movie
            if (not movies or movie > movies[-1])
            and len(users & users_by_movie[movie]) >= min_users
        }
        support |= {movies: len(users) for movies, users in level.items()}
    return support


def to_itemset_counts(itemsets) -> dict:
    rows = itemsets.collect()
    counts = {tuple(movies): n_users for movies, n_users in rows}
    assert len(counts) == len(rows), "a set occurs twice"
    return counts


@pytest.mark.parametrize(
    "likes_per_task", [0, 60, 10**6], ids=["joins", "both", "tasks"]
)
def test_finds_all_frequent_itemsets_without_duplicates(spark, likes_per_task):
    rng = random.Random(1)
    likes = {(u, m) for u in range(40) for m in range(-2, 12) if rng.random() < 0.27}
    likes |= {(user, 2**40) for user in range(38)} | {
        (0, movie) for movie in range(200)
    }
    expected = reference_frequent_itemsets(likes, 4)
    assert max(map(len, expected)) >= 4
    actual = mine_frequent_itemsets(
        make_df(spark, likes, PAIRS_SCHEMA), 4, likes_per_task
    )
    assert to_itemset_counts(actual) == expected


def test_itemset_size_is_unbounded(spark):
    likes = {(user, movie) for user in range(3) for movie in range(14)}
    counts = to_itemset_counts(
        mine_frequent_itemsets(make_df(spark, likes, PAIRS_SCHEMA), 3)
    )
    assert len(counts) == 2**14 - 1 and counts[tuple(range(14))] == 3


def test_long_user_history_is_counted_without_pair_explosion(spark):
    n_movies = 60_000
    short_histories = spark.range(2 * n_movies).selectExpr(
        "id DIV 4 * 2 + id % 2", "id DIV 2"
    )
    likes = short_histories.union(spark.range(n_movies).selectExpr("-1L", "id")).toDF(
        "user_id", "movie_id"
    )
    singletons = {(movie,): 3 for movie in range(n_movies)}
    pairs = {(movie, movie + 1): 3 for movie in range(0, n_movies, 2)}
    assert to_itemset_counts(mine_frequent_itemsets(likes, 3)) == singletons | pairs


def test_support_and_confidence_thresholds_are_inclusive(spark):
    stars = {(user, 1): 4 for user in range(20)} | {(user, 2): 5 for user in range(10)}
    stars |= {(user, 3): 4.5 for user in range(21)} | {
        (user, 4): 4 for user in range(9)
    }
    stars |= {(9, 4): 3.5, (30, 5): 5, (31, 5): 1}
    likes = {pair for pair, rating in stars.items() if rating >= 4}
    support = reference_frequent_itemsets(likes, 10)
    expected = {}
    for movies, n_both in support.items():
        for movie in movies if len(movies) > 1 else ():
            antecedent = tuple(other for other in movies if other != movie)
            if 2 * n_both >= support[antecedent]:
                confidence = n_both / support[antecedent]
                expected[antecedent, movie] = (
                    support[antecedent],
                    n_both,
                    confidence,
                    confidence * 22 / support[movie,],
                )

    rules = mine_association_rules(
        make_df(spark, to_rating_rows(stars), RATINGS_SCHEMA), RuleSettings()
    ).collect()

    assert_close({(tuple(rule[0]), rule[1]): rule[2:] for rule in rules}, expected)
    assert expected[(1,), 2][1:3] == (10, 0.5) and ((3,), 2) not in expected


def test_recommends_unrated_movies_by_best_matching_rule(spark):
    rules = [([1], 7, 20, 10, 0.5), ([1, 2], 7, 10, 9, 0.9), ([1, 3], 8, 10, 10, 1.0)]
    rules += [([2], 3, 10, 10, 1.0), ([2], 9, 40, 20, 0.5), ([1], 6, 20, 10, 0.5)]
    rules += [([1, 404], 5, 10, 10, 1.0)]
    stars = {(100, 1): 5, (100, 2): 4, (100, 3): 1, (200, 1): 4, (300, 1): 2}

    recommendations = recommend_from_rules(
        spark.createDataFrame([(*rule, 1.0) for rule in rules], RULES_SCHEMA),
        make_df(spark, to_rating_rows(stars), RATINGS_SCHEMA),
        n=2,
    )

    assert sorted(row[:4] for row in recommendations.collect()) == [
        (100, 1, 7, [1, 2]),
        (100, 2, 9, [2]),
        (200, 1, 6, [1]),
        (200, 2, 7, [1]),
    ]


@pytest.fixture
def split_paths(tmp_path) -> list[str]:
    """Write a train/holdout split and return the ratings, holdout and output paths.

    Three users like movies 1, 2 and 3. The other users' ratings of movie 3 are held out.
    """
    stars = {(user, movie): 5 for user in range(3) for movie in (1, 2, 3)}
    stars |= {(10, 1): 4, (10, 2): 4, (11, 1): 5, (11, 2): 3.5, (12, 1): 2}
    holdout = {(10, 3): 4, (11, 3): 3.5, (12, 3): 5, (13, 3): 5}
    pairs = [*holdout, (10, 3), (None, 3), (0, 404)]
    return [
        write_parquet_rows(
            tmp_path / "ratings.parquet",
            to_rating_rows(stars | holdout),
            RATINGS_SCHEMA,
        ),
        write_parquet_rows(tmp_path / "holdout.parquet", pairs, PAIRS_SCHEMA),
        str(tmp_path / "result"),
    ]


def test_holdout_validation_only_counts_users_matching_antecedent(spark, split_paths):
    rules = mine_validated_rules(
        spark, *split_paths, RuleSettings(min_users=3)
    ).collect()

    metrics = {
        (tuple(rule.liked_movie_ids), rule.movie_id): rule[-3:] for rule in rules
    }
    validated = {
        ((1,), 3): (2, 1, 0.5),
        ((2,), 3): (1, 1, 1.0),
        ((1, 2), 3): (1, 1, 1.0),
    }
    assert (
        len(rules) == 9 and metrics == dict.fromkeys(metrics, (0, 0, None)) | validated
    )
    assert {rule.n_both for rule in rules if rule.movie_id == 3} == {3}


def test_user_without_matching_rule_counts_as_miss(spark, split_paths):
    metrics = evaluate_suggestions(spark, *split_paths, RuleSettings(min_users=3), n=2)
    assert as_dict(metrics, 1) == {10: (1, 1, 0.5, 1.0, 1.0), 12: (1, 0, 0.0, 0.0, 0.0)}
