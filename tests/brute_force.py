"""Pure Python reference implementations for similarity and prediction, using exact fractions."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def deviations(ratings: dict) -> dict:
    """Return each rating minus its user's mean, keyed by (user, movie)."""
    by_user = defaultdict(list)
    for (user, _), rating in ratings.items():
        by_user[user].append(Fraction(str(rating)))
    return {
        (user, movie): Fraction(str(rating)) - sum(by_user[user]) / len(by_user[user])
        for (user, movie), rating in ratings.items()
    }


def compute_cosine_similarities(entries: dict, min_shared: int) -> dict:
    """Return (n_shared, cosine) per ascending row pair, given entries keyed by (row, feature)."""
    rows = defaultdict(dict)
    for (row, feature), value in entries.items():
        rows[row][feature] = value
    similarities = {}
    for left, right in combinations(sorted(rows), 2):
        shared = [
            (a, rows[right][f]) for f, a in rows[left].items() if f in rows[right]
        ]
        squared_norm_product = sum(a * a for a, _ in shared) * sum(
            b * b for _, b in shared
        )
        if len(shared) >= min_shared and squared_norm_product:
            similarities[left, right] = len(shared), sum(
                a * b for a, b in shared
            ) / math.sqrt(squared_norm_product)
    return similarities


def user_similarities(ratings: dict, min_shared: int) -> dict:
    """Return (n_shared, similarity) keyed by user pair."""
    return compute_cosine_similarities(deviations(ratings), min_shared)


def movie_similarities(ratings: dict, min_shared: int) -> dict:
    """Return (n_shared, similarity) keyed by movie pair."""
    return compute_cosine_similarities(
        {(m, u): value for (u, m), value in deviations(ratings).items()}, min_shared
    )
