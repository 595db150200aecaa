"""Queries restated in plain Python from their definitions, sharing nothing with code or SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from functools import cached_property
from itertools import permutations, product
from statistics import fmean
from typing import NamedTuple

import pyarrow.parquet as pq

ID = "-?[0-9]{1,18}"
NUMBER = "-?[0-9]{1,9}([.][0-9]+)?"


class ScoredRating(NamedTuple):
    user: int
    movie: int
    rating: float
    prediction: float
    n_neighbors: int


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def latest(rows) -> dict:
    """(time, stars) by (user, movie); sorting lets the latest, then highest, come last."""
    complete = sorted(row[::-1] for row in rows if None not in row)
    return {(u, m): (at, stars) for at, stars, m, u in complete}


def rmse(scored: list[ScoredRating]) -> float | None:
    return (
        math.sqrt(fmean((s.rating - s.prediction) ** 2 for s in scored))
        if scored
        else None
    )


def compute_accuracy_metrics(scored: list[ScoredRating]) -> tuple:
    return len(scored), sum(s.n_neighbors > 0 for s in scored), rmse(scored)


def bucket(stars: float) -> int:
    return min(math.floor(round(stars, 9)), 4)


def filter_weights_at_least(weights: dict, floor: float) -> dict:
    return {
        pair: weight
        for pair, weight in weights.items()
        if weight >= floor and weight > 0
    }


def filter_weights_above(weights: dict, floor: float) -> dict:
    return {pair: weight for pair, weight in weights.items() if weight > floor}


def compute_cosine_similarities(cells: dict) -> dict:
    """(n_shared, cosine or None) by ordered pair of rows, for exact values by (row, feature)."""
    shared = defaultdict(list)
    for members in group_by(cells, lambda cell: cell[1]).values():
        for a, b in permutations(members, 2):
            shared[a[0], b[0]].append((cells[a], cells[b]))

    def cosine(values: list) -> float | None:
        norms = sum(a * a for a, _ in values) * sum(b * b for _, b in values)
        return sum(a * b for a, b in values) / math.sqrt(norms) if norms else None

    return {
        pair: (len(v), cosine(v) if len(v) > 2 else None) for pair, v in shared.items()
    }


class ReferenceModel:
    """Training stars by (user, movie), and what follows from them."""

    def __init__(self, stars: dict):
        self.stars = stars
        self.history = group_by(sorted(stars), lambda pair: pair[0])
        self.raters = group_by(stars, lambda pair: pair[1])
        self.mean = {
            u: fmean(stars[p] for p in pairs) for u, pairs in self.history.items()
        }
        self.deviation = {
            pair: value - self.mean[pair[0]] for pair, value in stars.items()
        }
        self._whole = {
            p: round(2 * len(self.history[p[0]]) * d) for p, d in self.deviation.items()
        }

    @cached_property
    def overlaps(self) -> dict:
        return compute_cosine_similarities(self._whole)

    def similarities(self, min_shared: int = 4) -> dict:
        return {
            p: s
            for p, (n, s) in self.overlaps.items()
            if n >= min_shared and s is not None
        }

    def movie_similarities(self) -> dict:
        exact = {
            (m, u): Fraction(d, len(self.history[u]))
            for (u, m), d in self._whole.items()
        }
        return {
            p: s
            for p, (n, s) in compute_cosine_similarities(exact).items()
            if n >= 4 and s is not None
        }

    def nearest(self, k: int) -> dict:
        similar = filter_weights_above(self.similarities(), 0)
        order = sorted(similar, key=lambda pair: (-round(similar[pair], 9), pair[1]))
        lists = group_by(order, lambda pair: pair[0]).values()
        return {pair: similar[pair] for pairs in lists for pair in pairs[:k]}

    def estimate(self, user: int, terms: list[tuple]) -> tuple[float, int]:
        shift = (
            sum(w * d for w, d in terms) / sum(abs(w) for w, _ in terms) if terms else 0
        )
        return min(max(self.mean[user] + shift, 0), 5), len(terms)

    def predict(self, weights: dict, user: int, movie: int) -> tuple[float, int]:
        terms = [
            (weights.get((user, p[0])), self.deviation[p])
            for p in self.raters.get(movie, [])
        ]
        return self.estimate(user, [term for term in terms if term[0]])

    def score(self, weights: dict, truth: dict) -> list[ScoredRating]:
        known = [pair for pair in truth if pair[0] in self.mean]
        return [
            ScoredRating(*pair, truth[pair], *self.predict(weights, *pair))
            for pair in known
        ]

    def top_ten(self, weights: dict) -> dict:
        lists = defaultdict(list)
        for user, links in group_by(weights, lambda pair: pair[0]).items():
            movies = {m for _, other in links for _, m in self.history.get(other, [])}
            unrated = [
                m for m in movies if user in self.mean and (user, m) not in self.stars
            ]
            found = {movie: self.predict(weights, user, movie) for movie in unrated}
            best_first = sorted(
                found, key=lambda m: (-round(found[m][0], 9), -found[m][1], m)
            )
            lists[user] = best_first[:10]
        return lists


class ReferenceQueries:
    """One public method per query, returning its rows as tuples."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._dated = latest(self._rows("ratings"))
        self._full = ReferenceModel(
            {pair: stars for pair, (_, stars) in self._dated.items()}
        )
        holdout = self._pairs("holdout_pairs")
        self._train = ReferenceModel(
            {p: s for p, s in self._full.stars.items() if p not in holdout}
        )
        self._truth = {p: s for p, s in self._full.stars.items() if p in holdout}
        complete = [row for row in self._rows("neighbor_weights") if None not in row]
        self._usable = sorted(
            (u, v, w) for u, v, w in complete if math.isfinite(w) and u != v
        )
        self._weights = {(u, v): w for u, v, w in self._usable}
        self._positive = filter_weights_at_least(self._weights, 0.1)
        self._scored = self._score(self._positive)

    def _rows(self, table: str) -> list[tuple]:
        rows = pq.read_table(f"{self._data_dir}/{table}.parquet").to_pylist()
        return [tuple(row.values()) for row in rows]

    def _pairs(self, table: str) -> set:
        return {row for row in self._rows(table) if None not in row}

    def _score(self, weights: dict) -> list[ScoredRating]:
        return self._train.score(weights, self._truth)

    def input_file_audit(self):
        def of_csv(line, forms):
            fields = [
                re.sub('(?s)\\A"(.*)"\\Z', r"\1", field) for field in line.split(",")
            ]
            fields = (fields + [""] * 3)[: len(forms)]
            broken = any(
                field and not re.fullmatch(f, field) for f, field in zip(forms, fields)
            )
            return (
                1
                if fields[0] == "userId"
                else 2 if broken else 3 if "" in fields else 4
            )

        def of_weight(line):
            match = re.fullmatch(
                rf"\(\(({ID}),({ID})\),{NUMBER}([eE][-+]?[0-9][0-9]?)?\)", line
            )
            return 2 if not match else 3 if int(match[1]) == int(match[2]) else 4

        for source, judge in {
            "rating_lines": lambda line: of_csv(line, [ID, ID, NUMBER, "[0-9]{1,10}"]),
            "holdout_lines": lambda line: of_csv(line, [ID, ID]),
            "similarity_lines": of_weight,
        }.items():
            for name, rows in group_by(self._rows(source), lambda row: row[1]).items():
                kinds = {
                    number: judge(line) if line else 0 for _, _, number, line in rows
                }
                first = min(
                    (number for number, kind in kinds.items() if kind == 2),
                    default=None,
                )
                yield source, name, len(rows), *map(
                    list(kinds.values()).count, range(5)
                ), first

    def weight_table_audit(self):
        rows = self._rows("neighbor_weights")
        weights = self._weights
        complete = [row for row in rows if None not in row]
        finite = [row for row in complete if math.isfinite(row[2])]
        known = {row[0] for row in self._rows("ratings")}
        yield (
            *(len(rows), len(rows) - len(complete), len(complete) - len(finite)),
            *(len(finite) - len(self._usable), len(self._usable), len(weights)),
            len({(u, v) for u, v, w in self._usable if w != weights[u, v]}),
            sum(abs(w) > 1 for w in weights.values()),
            sum((v, u) not in weights for u, v in weights),
            sum(
                abs(weights.get((v, u), w) - w) > 1e-9 for (u, v), w in weights.items()
            ),
            sum(not known.issuperset(pair) for pair in weights),
        )

    def stored_weight_drift(self):
        similar = self._train.similarities()
        for pair, weight in self._weights.items():
            n_shared = self._train.overlaps.get(pair, [0])[0]
            today = similar.get(pair, 0)
            yield *pair, weight, n_shared, today, (weight >= 0.1) != (today >= 0.1)

    def similarity_distribution(self):
        values = [round(value, 9) for value in self._train.similarities().values()]
        total = math.perm(len(self._train.mean), 2)
        for band, n in {
            "none": total - len(values),
            "negative": sum(value < 0 for value in values),
            "zero": values.count(0),
            "weak": sum(0 < value < 0.1 for value in values),
            "moderate": sum(0.1 <= value <= 0.5 for value in values),
            "strong": sum(value > 0.5 for value in values),
        }.items():
            yield band, n, n / total

    def neighbor_rule_counts(self):
        for user, pairs in self._train.history.items():
            own = {
                other: self._weights.get((user, other), 0) for other in self._train.mean
            }
            n_signed = sum(weight != 0 for weight in own.values())
            yield user, len(pairs), n_signed, len(
                filter_weights_at_least(own, 0.1)
            ), len(filter_weights_above(own, 0.5))

    def holdout_coverage(self):
        left = self._pairs("holdout_pairs")
        for outcome, fits in {
            "unknown_user": lambda pair: pair[0] not in self._train.mean,
            "unrated": lambda pair: pair not in self._truth,
            "unknown_movie": lambda pair: pair[1] not in self._train.raters,
            "no_neighbor": lambda pair: not self._train.predict(self._positive, *pair)[
                1
            ],
            "supported": lambda pair: True,
        }.items():
            pairs = set(filter(fits, left))
            left -= pairs
            yield outcome, len(pairs), len({user for user, _ in pairs})

    def user_profiles(self):
        for user, pairs in self._train.history.items():
            deviations = [self._train.deviation[pair] for pair in pairs]
            yield user, len(pairs), self._train.mean[user], [
                m for _, m in pairs
            ], deviations

    def co_rated_movies(self):
        deviation = self._train.deviation
        for user, other in filter_weights_above(self._weights, 0.5):
            for _, movie in self._train.history.get(user, []):
                if (other, movie) in deviation:
                    yield user, other, movie, deviation[user, movie], deviation[
                        other, movie
                    ]

    def probe_neighbor_export(self):
        rated = {row[:2] for row in self._rows("ratings") if None not in row[:3]}
        trained = {user for user, _ in rated - self._pairs("holdout_pairs")}
        targets = trained & {user for user, _ in self._pairs("probe_pairs")}
        return [
            (u, v, w)
            for (u, v), w in filter_weights_above(self._weights, 0.5).items()
            if u in targets
        ]

    def knn_predict(self):
        return self._score(self._train.nearest(10))

    def movie_cf_predict(self):
        similar = filter_weights_at_least(self._train.movie_similarities(), 0.1)
        deviation = self._train.deviation
        for user, movie, stars, *_ in self._scored:
            close = [m for _, m in self._train.history[user] if (movie, m) in similar]
            terms = [(similar[movie, m], deviation[user, m]) for m in close]
            yield user, movie, stars, *self._train.estimate(user, terms)

    def cold_start_predict(self):
        model = self._full
        for user, movie in self._pairs("probe_pairs"):
            if user in model.mean:
                value, n_neighbors = model.predict(self._positive, user, movie)
                yield user, movie, value, "neighbors" if n_neighbors else "user_mean"
            elif movie in model.raters:
                yield user, movie, fmean(
                    map(model.stars.get, model.raters[movie])
                ), "movie_mean"
            else:
                yield user, movie, fmean(model.stars.values()), "global_mean"

    def bias_baseline_fit(self):
        stars = self._train.stars
        of_user = Counter()
        of_movie = Counter()
        mean = fmean(stars.values())
        for _ in range(10):
            for movie, pairs in self._train.raters.items():
                residual = sum(stars[pair] - mean - of_user[pair[0]] for pair in pairs)
                of_movie[movie] = residual / (len(pairs) + 5)
            for user, pairs in self._train.history.items():
                residual = sum(stars[pair] - mean - of_movie[pair[1]] for pair in pairs)
                of_user[user] = residual / (len(pairs) + 5)
        for u, m in self._pairs("holdout_pairs"):
            yield u, m, of_user[u], of_movie[m], min(
                max(mean + of_user[u] + of_movie[m], 0), 5
            )

    def preset_comparison(self):
        for method, weights in {
            "positive": filter_weights_at_least(self._train.similarities(), 0.1),
            "signed": self._train.similarities(3),
            "strong": filter_weights_above(self._train.similarities(), 0.5),
            "user_mean": {},
        }.items():
            yield method, *compute_accuracy_metrics(self._score(weights))

    def weight_floor_sweep(self):
        for pct in range(0, 100, 10):
            yield pct, *compute_accuracy_metrics(
                self._score(filter_weights_at_least(self._weights, pct / 100))
            )

    def min_overlap_sweep(self):
        for n in (3, 4, 5, 8, 12, 20):
            yield n, *compute_accuracy_metrics(
                self._score(filter_weights_at_least(self._train.similarities(n), 0.1))
            )

    def neighbor_count_sweep(self):
        return [
            (k, *compute_accuracy_metrics(self._score(self._train.nearest(k))))
            for k in (5, 10, 20, 50, 100)
        ]

    def shrinkage_sweep(self):
        kept = {
            p: self._train.overlaps[p]
            for p in filter_weights_at_least(self._train.similarities(), 0.1)
        }
        for extra in (0, 2, 5, 10, 25, 100):
            weights = {
                pair: value * n / (n + extra) for pair, (n, value) in kept.items()
            }
            yield extra, *compute_accuracy_metrics(self._score(weights))

    def user_cf_cross_validation(self):
        in_time = sorted(self._dated, key=lambda pair: (self._dated[pair][0], pair[1]))
        histories = group_by(in_time, lambda pair: pair[0]).values()
        stars = self._full.stars
        for fold in range(5):
            truth = {
                pair: stars[pair] for pairs in histories for pair in pairs[fold::5]
            }
            model = ReferenceModel(
                {pair: stars[pair] for pair in stars if pair not in truth}
            )
            yield fold, *compute_accuracy_metrics(
                model.score(filter_weights_at_least(model.similarities(), 0.1), truth)
            )

    def temporal_backtest(self):
        cutoff = datetime(2023, 1, 1, tzinfo=UTC)
        halves = group_by(self._rows("ratings"), lambda row: row[3] and row[3] < cutoff)
        model = ReferenceModel(
            {pair: stars for pair, (_, stars) in latest(halves[True]).items()}
        )
        test = {
            p: row for p, row in latest(halves[False]).items() if p not in model.stars
        }
        weights = filter_weights_at_least(model.similarities(), 0.1)
        for month, pairs in group_by(
            test, lambda p: test[p][0].date().replace(day=1)
        ).items():
            yield month, len(pairs), *compute_accuracy_metrics(
                model.score(weights, {p: test[p][1] for p in pairs})
            )

    def ranking_quality(self):
        lists = self._train.top_ten(self._positive)
        gains = [1 / math.log2(n) for n in range(2, 12)]
        liked = group_by((s for s in self._scored if s.rating >= 4), lambda s: s.user)
        for user, rows in liked.items():
            hits = [
                g
                for g, movie in zip(gains, lists[user])
                if movie in {s.movie for s in rows}
            ]
            ndcg = sum(hits) / sum(gains[: len(rows)])
            yield user, len(rows), len(hits), len(hits) / 10, len(hits) / len(
                rows
            ), ndcg

    def recommendation_exposure(self):
        lists = self._full.top_ten(self._positive).values()
        for movie, raters in self._full.raters.items():
            ranks = [movies.index(movie) + 1 for movies in lists if movie in movies]
            yield movie, len(raters), len(ranks), ranks.count(1), (
                fmean(ranks) if ranks else None
            )

    def error_by_support(self):
        def step(scored: ScoredRating) -> int:
            return max(n for n in (0, 1, 2, 3, 5, 10, 20) if n <= scored.n_neighbors)

        for support, rows in group_by(self._scored, step).items():
            by_mean = [s._replace(prediction=self._train.mean[s.user]) for s in rows]
            yield support, len(rows), rmse(rows), rmse(by_mean)

    def absolute_error_histogram(self):
        misses = [bucket(abs(s.rating - s.prediction)) for s in self._scored]
        for n in range(5):
            label = f">={n} and <{n + 1}" if n < 4 else ">=4"
            yield n, label, misses.count(n), misses.count(n) / len(misses)

    def rating_confusion_matrix(self):
        cells = Counter((bucket(s.rating), bucket(s.prediction)) for s in self._scored)
        return [(*cell, cells[cell]) for cell in product(range(5), repeat=2)]

    def worst_predicted_movies(self):
        by_movie = group_by(self._scored, lambda s: s.movie)
        rows = [
            (m, len(s), len(s) * rmse(s) ** 2, rmse(s)) for m, s in by_movie.items()
        ]
        rows.sort(key=lambda row: (-round(row[2], 9), row[0]))
        return [(rank, *row) for rank, row in enumerate(rows[:100], start=1)]

    def stream_user_means(self):
        current = latest(
            self._rows("ratings") + [row[1:5] for row in self._rows("rating_feed")]
        )
        for user, pairs in group_by(current, lambda pair: pair[0]).items():
            times, stars = zip(*map(current.get, pairs))
            yield user, len(pairs), fmean(stars), max(times)

    def stream_probe_predictions(self):
        asked = [
            pair for pair in self._pairs("probe_pairs") if pair[0] in self._full.mean
        ]
        return [(*pair, *self._full.predict(self._weights, *pair)) for pair in asked]

    def stream_daily_error(self):
        for day, events in group_by(
            self._pairs("rating_feed"), lambda row: row[5].date()
        ).items():
            scored = [
                s
                for e in events
                for s in self._full.score(self._positive, {e[1:3]: e[3]})
            ]
            yield day, len(events), len(scored), rmse(scored)
