"""Holding out each user's latest ratings, and the files that carry the split to other jobs."""

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, unix_seconds

from reelkin.functions.text import format_plain_decimal
from reelkin.jobs.datasets import build_holdout
from reelkin.jobs.neighborhood import predict_holdout
from reelkin.sources import formats
from reelkin.sources.loaders import load_pairs, load_ratings
from tests.helpers import as_dict, make_df, write_lines

EDGE_CASE_RATINGS = [
    "0.00001",
    "-0.00012",
    "123456789.5",
    "10000000",
    "999999999.9999999999",
    "-0",
    "4",
]


def rating_lines() -> list[str]:
    """Made-up lines with tied times, changed ratings, odd stars and one user who rates a third."""
    chance = random.Random(5)
    users = [*range(1, 12), *[-(10**17)] * 6]
    lines = [
        f"{chance.choice(users)},{chance.randrange(90)},{chance.randint(1, 10) / 2},{second}"
        for second in chance.choices([0, 5, 6, 9_999_999_999], k=240)
    ]
    lines += [
        f"20,{movie},{stars},1" for movie, stars in enumerate([*EDGE_CASE_RATINGS, "1"])
    ]
    lines += [f"{30 + n},{movie},3,7" for n in (4, 5) for movie in range(500, 500 + n)]
    return lines + lines[:30]


def reference_holdout_split(lines: list[str]) -> tuple[dict, dict]:
    """Train and hold-out, as (second, stars) by user and movie."""
    current = {}
    for user, movie, stars, second in (line.split(",") for line in lines):
        pair, value = (int(user), int(movie)), (int(second), float(stars))
        current[pair] = max(current.get(pair, value), value)
    held = {}
    for user in {user for user, _ in current}:
        history = sorted(
            (value[0], pair) for pair, value in current.items() if pair[0] == user
        )
        held |= {
            pair: current[pair]
            for _, pair in history[len(history) - len(history) // 5 :]
        }
    return {pair: value for pair, value in current.items() if pair not in held}, held


def run_build_holdout(spark, folder: Path):
    lines = rating_lines()
    write_lines(
        folder / "in" / "a.csv",
        ["userId,movieId,rating,timestamp", *lines[:99], "1,2,3,"],
    )
    write_lines(folder / "in" / "b.csv", ["1;2;3;4", *lines[99:]])
    return build_holdout(spark, str(folder / "in"), str(folder / "split"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("holdout")
    run_build_holdout(spark, path)
    return path


def test_the_latest_fifth_is_held_out(spark, tmp_path, any_group_size):
    train, held = reference_holdout_split(rating_lines())
    expected = {
        (u, m): (
            stars,
            second,
            sum(p[0] == u for p in train),
            sum(p[1] == m for p in train),
        )
        for (u, m), (second, stars) in held.items()
    }
    holdout = run_build_holdout(spark, tmp_path).withColumn(
        "rated_at", unix_seconds("rated_at")
    )
    assert as_dict(holdout, 2) == expected
    assert expected[35, 504] == (3, 7, 4, 0) and all(user != 34 for user, _ in expected)
    quarantine = spark.read.parquet(f"{tmp_path}/split/quarantine")
    assert [row.line for row in quarantine.collect()] == ["1;2;3;4"]


def test_every_reader_loads_both_files_without_loss(spark, folder, tmp_path):
    train, held = reference_holdout_split(rating_lines())
    headers = {"train": "userId,movieId,rating,timestamp", "holdout": "userId,movieId"}
    for name, header in headers.items():
        files = list((folder / "split" / f"{name}_csv").glob("part-*"))
        assert {file.read_text().splitlines()[0] for file in files} == {header}

    def load(loader, name, line_format):
        quarantine = f"{tmp_path}/{line_format.__name__}"
        rows = loader(spark, f"{folder}/split/{name}_csv", quarantine, line_format)
        assert spark.read.parquet(quarantine).isEmpty()
        return rows

    lenient = load(load_ratings, "train", formats.parse_rating_csv)
    timed = lenient.select("user_id", "movie_id", unix_seconds("rated_at"), "rating")
    assert as_dict(timed, 2) == train
    strict = load(load_ratings, "train", formats.parse_positional_ratings).drop(
        "line_id"
    )
    assert as_dict(strict, 2) == {pair: stars for pair, (_, stars) in train.items()}
    for line_format in (formats.parse_pair_csv, formats.parse_positional_pairs):
        assert sorted(load(load_pairs, "holdout", line_format).collect()) == sorted(
            held
        )


def test_doubles_are_printed_without_an_exponent(spark):
    values = [
        sign * 1.2345678901234567 * 10.0**e for sign in (1, -1) for e in range(-30, 30)
    ]
    values += [0.0, 5e-324, 1e-3, 1e-4, 1e7, 1.5e7, 1e300]
    rows = make_df(spark, [(value,) for value in values], "value double")
    for value, text in rows.select(
        "value", format_plain_decimal(col("value"))
    ).collect():
        assert (
            float(text) == value and text == format(Decimal(text), "f") and "." in text
        )
