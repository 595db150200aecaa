"""Small test datasets. All data is synthetic, including the malformed text lines."""

import random
from datetime import UTC, datetime, timedelta

BASE_TIMESTAMP = datetime(2023, 1, 1, tzinfo=UTC)

_EXAMPLE_RATINGS_BY_USER = {
    1: [5, 4, 4, 3, 5, 2.5],
    2: [4, 3, 2, 1, 5, None, 2],
    3: [1, 3, 3, 5, 1, 5],
    4: [4, 4, 3, 3, 4, 1],
    5: [3, 3, 3, 3, 3, 4],
    6: [0.5, 1, 1, 1.5, 0.5, 2.5],
    7: [5, 3, 3.5],
    8: [4],
}
EXAMPLE_RATINGS = {
    (user, movie): float(stars)
    for user, row in _EXAMPLE_RATINGS_BY_USER.items()
    for movie, stars in enumerate(row, start=1)
    if stars is not None
}
_EXAMPLE_HOLDOUT_BY_USER = {
    1: [5, 6],
    2: [6, 7],
    4: [3, 5],
    5: [6],
    6: [5, 6],
    7: [3],
    8: [1],
}
EXAMPLE_HOLDOUT = [
    (user, movie)
    for user, movies in _EXAMPLE_HOLDOUT_BY_USER.items()
    for movie in movies
]

_MALFORMED_LINES = [
    None,
    "",
    ",",
    '"',
    '"",""',
    "userId,movieId",
    '"userId",1',
    "1;2;3.0;4",
    " 1,2,3.0,4",
    "１,2,3.0,4",
    "1,2\n",
    "1,2,3.0,4\n",
    "1,2,NaN,4",
    '1,2,"3,5",4',
    "1,2,3.0,16000000000",
    "1,2,3.0,4,,",
    "1,2,3.0,,x",
    '"001","002","4","5"',
    "1" * 19 + ",2,3.0,4",
    "3",
    "((1,2),NaN)",
    "((1,2),0.5)\n",
    "((1, 2),0.5)",
    "((01,1),0.9)",
    "((1,2),1.0E-5)((1,2),1.0)",
]


def make_skewed_ratings(seed: int, n_users: int = 40, n_movies: int = 25) -> dict:
    """Generate skewed ratings in half-star increments, keyed by (user, movie).

    Most users rate the first few movies, and two users rate nearly every movie.
    """
    rng = random.Random(seed)
    return {
        (user, movie): rng.randint(1, 10) / 2
        for user in range(n_users)
        for movie in range(n_movies)
        if rng.random() < (0.95 if user < 2 else max(0.15, 1 - movie / 8))
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, with realistic data quality issues."""
    rng = random.Random(7)
    users = [*range(-2, 22), 2**40, 10**17]
    movies = [*range(-1, 18), 2**35]
    stars = [half_stars / 2 for half_stars in range(1, 11)]
    offsets = (-40 * 86_400, -86_400, -1, 0, 1, 31 * 86_400 - 1, 31 * 86_400)
    times = [BASE_TIMESTAMP + timedelta(seconds=offset) for offset in offsets]
    weight_values = [
        0.0,
        0.1,
        0.5,
        0.6,
        0.8,
        0.9,
        1.0000001,
        -0.7,
        1e-5,
        float("nan"),
        float("inf"),
    ]

    def generate_rows(n_rows: int, *columns: list) -> list[tuple]:
        rows = [
            tuple(
                None if rng.random() < 0.04 else rng.choice(values)
                for values in columns
            )
            for _ in range(n_rows)
        ]
        return rows + rows[: n_rows // 8]

    def as_csv(rows: list[tuple]) -> list[str]:
        def format_field(value) -> str:
            return str(int(value.timestamp()) if isinstance(value, datetime) else value)

        return [
            ",".join("" if value is None else format_field(value) for value in row)
            for row in rows
        ]

    def as_line_table(*files: list) -> list[tuple]:
        lines = [
            (f"file-{file_index}", line_no, line)
            for file_index, file in enumerate(files)
            for line_no, line in enumerate(file + _MALFORMED_LINES, start=1)
        ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    ratings = generate_rows(420, users, movies, stars, times)
    ratings += [(50, movie, 3.0, times[0]) for movie in movies] + [
        (51, 0, 4.0, times[-1])
    ]
    ratings += [(52, 1, 2.0, None), (0, 60, 1.0, times[0])]
    ratings += [
        (user, movie, 4.0, times[1])
        for user in range(100, 111)
        for movie in (90, 91, 92)
    ]
    ratings += [(user, 90, 4.5, times[1]) for user in users[:6]] + [
        (100, 92, 3.5, times[2])
    ]
    holdout = generate_rows(70, users, movies) + [
        (51, 0),
        (0, 60),
        (0, 61),
        (99, 0),
        (50, 1),
    ]
    probes = generate_rows(50, [*users, 50, 52, 99], [*movies, 61]) + [(99, 61)]
    weights = generate_rows(330, [*users, 50, 52, 99], [*users, 50, 99], weight_values)
    arrival_times = [times[3] + timedelta(hours=hours) for hours in (1, 2, 23, 24, 72)]
    events = generate_rows(90, [*users[:9], 70, 71], [*movies, 80], stars, times)
    feed = [
        (event_id, *event, rng.choice(arrival_times))
        for event_id, event in enumerate(events)
    ]
    return {
        "ratings": ratings,
        "holdout_pairs": holdout,
        "probe_pairs": probes,
        "audit_pairs": [(0, 1), (0, 2), (1, None), (50, 3), (99, 1), (None, 1)],
        "neighbor_weights": weights,
        "rating_feed": feed + feed[::7],
        "rating_lines": as_line_table(
            as_csv(ratings[:200]),
            ["userId,movieId,rating,timestamp", *as_csv(ratings[200:])],
            [
                'RATING,"userId",movieId',
                *as_csv([(r, u, m) for u, m, r, _ in ratings[:30] if r]),
            ],
        ),
        "holdout_lines": as_line_table(["userId,movieId", *as_csv(holdout)]),
        "probe_lines": as_line_table(
            ["userId,movieId,userId", *as_csv(probes[:25])],
            ['note,"MOVIEID",userid', *as_csv([("x", m, u) for u, m in probes[25:]])],
            ["viewer,film", "1,2"],
            [],
        ),
        "similarity_lines": as_line_table([f"(({u},{v}),{w})" for u, v, w in weights]),
    }
