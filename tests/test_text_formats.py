"""Tests for reading and writing text formats. The malformed lines are synthetic test data."""

import gzip

import pytest

from reelkin.jobs.imports import import_probes, import_ratings
from reelkin.sources import formats
from reelkin.sources.exports import (
    PREDICTION_TEXT,
    SCORED_TEXT,
    USER_MEAN_TEXT,
    WEIGHT_TEXT,
    export_text,
)
from reelkin.sources.lines import read_lines
from reelkin.sources.loaders import load_weights
from reelkin.sources.tables import LINES_SCHEMA, PAIRS_SCHEMA, WEIGHTS_SCHEMA
from tests.helpers import as_dict, make_df, read_text_lines, write_lines


def parse(spark, line_format, lines, *columns):
    rows = [
        (line_no, "file", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    parsed_df = line_format(make_df(spark, rows, LINES_SCHEMA)).selectExpr(
        "line_id", *columns
    )
    return {
        lines[line_no - 1]: values for line_no, values in as_dict(parsed_df, 1).items()
    }


def test_rating_csv_lines_get_first_matching_status(spark):
    expected = {
        None: ("blank", None),
        "": ("blank", None),
        "userId,movieId,rating,timestamp": ("header", None),
        '"userId",anything': ("header", None),
        "userid,movieId": ("malformed", "invalid user_id"),
        " 1,2,3.5,4": ("malformed", "invalid user_id"),
        "1" * 19 + ",2,3.5,4": ("malformed", "invalid user_id"),
        '",2,3.5,4': ("malformed", "invalid user_id"),
        "1,２,3.5,4": ("malformed", "invalid movie_id"),
        ",2,NaN,4": ("malformed", "invalid rating"),
        '1,2,"3,5",4': ("malformed", "invalid rating"),
        "1,2,3.5,1600000000000": ("malformed", "invalid rated_at"),
        "1,2,3.5,4\n": ("malformed", "invalid rated_at"),
        '1,2,"",4': ("unusable", "missing rating"),
        "1,2,3.5": ("unusable", "missing rated_at"),
        "1,2,3.5,4,more,fields": ("good", None),
    }
    assert (
        parse(spark, formats.parse_rating_csv, list(expected), "status", "reason")
        == expected
    )


def test_rating_csv_fields_are_cast_to_expected_types(spark):
    expected = {
        '"007",-2,"10",1600000000': (7, -2, 10.0, 1_600_000_000),
        "9000000000,2,-1.0,": (9_000_000_000, 2, -1.0, None),
        "1,x,3,4": (None, None, None, None),
    }
    columns = ["user_id", "movie_id", "rating", "unix_seconds(rated_at)"]
    assert parse(spark, formats.parse_rating_csv, list(expected), *columns) == expected


@pytest.mark.parametrize(
    "line_format, expected",
    [
        (
            formats.parse_positional_ratings,
            {
                "1,2,3.5,last week": "good",
                "1,2,3.5,4,,": "good",
                "1,2,3.5,": "malformed",
                "1,2,3.5,,5": "malformed",
                '"1",2,3.5,4': "malformed",
                ",,,": "malformed",
                "userId": "header",
            },
        ),
        (
            formats.parse_positional_pairs,
            {
                "1,2": "good",
                "1,2,": "malformed",
                "1,": "malformed",
                "userId,movieId": "header",
            },
        ),
        (
            formats.parse_weight_text,
            {
                "((1,2),1.0E-5)": "good",
                "((-1,2),-3)": "good",
                "((01,1),0.5)": "unusable",
                "((1,2),NaN)": "malformed",
                "((1,2),0,5)": "malformed",
                "((1, 2),0.5)": "malformed",
                "((1,2),1e100)": "malformed",
                "((1,2),0.5": "malformed",
                "userId": "malformed",
            },
        ),
    ],
    ids=["ratings", "pairs", "weights"],
)
def test_strict_formats(spark, line_format, expected):
    assert parse(spark, line_format, list(expected), "status") == expected


def test_import_probes_resolves_columns_from_each_file_header(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", ["userId,movieId", "1,2", "01,2", "3"])
    write_lines(
        tmp_path / "in/b.csv", ['ticket,"MOVIEID",UserID', "t-1,2,1", "t-2,5,4"]
    )
    write_lines(tmp_path / "in/c.csv", ["viewer,movieId", "8,9"])

    pairs_df = import_probes(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert as_dict(pairs_df, 2) == {(1, 2): 3, (4, 5): 1}
    quarantined_rows = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {
        (row.file_name[-5:], row.line_no, row.reason) for row in quarantined_rows
    } == {
        ("a.csv", 4, "missing movie_id"),
        ("c.csv", 1, "the file's header lacks userId or movieId"),
        ("c.csv", 2, "the file's header lacks userId or movieId"),
    }


def test_import_ratings_can_resolve_columns_from_each_file_header(spark, tmp_path):
    header = 'Rating,"MOVIEID",note,userid,timestamp,rating'
    lines = [
        header,
        "4,2,n,1,9,x,extra",
        header,
        "",
        '3.5,3,"",1,9,x',
        ",4,n,1",
        "x,5,n,1,9,x",
    ]
    write_lines(tmp_path / "in/a.csv", lines)
    write_lines(tmp_path / "in/b.csv", ["userId,movieId,rating", "7,8,1.0,not a time"])
    write_lines(tmp_path / "in/c.csv", ["1,2,3.0,4"])

    ratings_df = import_ratings(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), by_header=True
    )

    columns = ["user_id", "movie_id", "rating", "unix_seconds(rated_at)", "is_complete"]
    assert as_dict(ratings_df.selectExpr(*columns), 2) == {
        (1, 2): (4.0, 9, True),
        (1, 3): (3.5, 9, False),
        (1, 4): (None, None, False),
        (7, 8): (1.0, None, True),
    }
    quarantined_rows = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {
        (row.file_name[-5:], row.line_no, row.reason) for row in quarantined_rows
    } == {
        ("a.csv", 7, "invalid rating"),
        ("c.csv", 1, "the file's header lacks userId, movieId or rating"),
    }


@pytest.mark.parametrize("positional", [False, True])
def test_header_mismatch_is_quarantined_and_logged(spark, tmp_path, caplog, positional):
    bad_headers = {
        "movieId,userId,rating,timestamp",
        "userId,rating,movieId",
        "userId,movieId,rating",
    }
    for file_no, header in enumerate([*bad_headers, "userId,movieId,rating,timestamp"]):
        write_lines(tmp_path / f"in/{file_no}.csv", [header, "900,1,4.0,5"])

    import_ratings(spark, str(tmp_path / "in"), str(tmp_path / "out"), positional)

    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "line", "reason"
    )
    assert as_dict(quarantine_df, 1) == dict.fromkeys(
        bad_headers, formats.HEADER_MISMATCH_REASON
    )
    assert "is read by position" in caplog.text


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    write_lines(tmp_path / "long.txt", (f"long {n}" for n in range(1, 301)))
    (tmp_path / "short.txt.gz").write_bytes(gzip.compress(b"short 1\r\nshort 2"))

    spark.conf.set("spark.sql.files.maxPartitionBytes", 512)
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len({row.line_id for row in lines}) == 302
    assert all(row.line.endswith(f" {row.line_no}") for row in lines)


def test_exported_weights_are_sorted_and_round_trip_exactly(spark, tmp_path):
    weights = {(u, v): (u + 1) / (v + 7) for u in (100, -3, 20) for v in (9, 10)}
    weights[2**40, 1] = 1e-5
    df = make_df(
        spark, [(*pair, weight) for pair, weight in weights.items()], WEIGHTS_SCHEMA
    )

    export_text(df.repartition(3), WEIGHT_TEXT, str(tmp_path / "text"))

    lines = read_text_lines(tmp_path / "text")
    assert [line.split(")")[0] for line in lines] == [
        f"(({u},{v}" for u, v in sorted(weights)
    ]
    assert lines[-1] == f"(({2**40},1),1.0E-5)"
    loaded_df = load_weights(
        spark, str(tmp_path / "text"), str(tmp_path / "quarantine")
    )
    assert as_dict(loaded_df.drop("n_lines"), 2) == weights


@pytest.mark.parametrize(
    "text_format, line",
    [
        (SCORED_TEXT, "((1,6),(2.5,2.0))"),
        (PREDICTION_TEXT, "(1,6,2.0)"),
        (USER_MEAN_TEXT, "(1,4.0)"),
    ],
)
def test_export_text_writes_tuple_formats(spark, tmp_path, text_format, line):
    schema = f"{PAIRS_SCHEMA}, rating double, prediction double, user_mean double"
    export_text(
        make_df(spark, [(1, 6, 2.5, 2.0, 4.0)], schema),
        text_format,
        str(tmp_path / "out"),
    )
    assert read_text_lines(tmp_path / "out") == [line]
