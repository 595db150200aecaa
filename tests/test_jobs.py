"""End-to-end job tests, from input files to output files. Malformed lines are synthetic."""

from contextlib import contextmanager, nullcontext
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from reelkin.functions.stars import rmse
from reelkin.jobs import two_stage
from reelkin.jobs.neighborhood import (
    precompute_similarities,
    predict_holdout,
    trace_probes,
)
from reelkin.jobs.preparation import (
    clean_ratings,
    export_probe_neighbors,
    export_user_means,
)
from reelkin.jobs.similarity_store import (
    apply_changes,
    refresh_similarities,
    get_similarity_table,
)
from reelkin.operators.presets import SIGNED
from reelkin.plans import common_sql
from reelkin.plans.common import table_paths
from reelkin.sources import versions
from reelkin.sources.tables import FEED_SCHEMA, WEIGHTS_SCHEMA, read_weights
from tests import brute_force
from tests.helpers import (
    as_dict,
    assert_close,
    assert_same_rows,
    to_rating_rows,
    run_sql,
    read_text_lines,
    write_data_dir,
    write_lines,
    write_parquet_rows,
)
from tests.plain_python import ReferenceQueries
from tests.samples import (
    BASE_TIMESTAMP,
    EXAMPLE_HOLDOUT,
    EXAMPLE_RATINGS,
    make_edge_case_tables,
    make_skewed_ratings,
)


@contextmanager
def stopped_before_completing(table_path: str):
    """Simulate an interrupt after a version's data is written but before its commit marker."""
    original_write_text = versions.write_text

    def write_or_interrupt(spark, path, text):
        if path.startswith(table_path):
            raise KeyboardInterrupt
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "write_text", write_or_interrupt)
        yield


@pytest.fixture(scope="module")
def text_inputs(spark, tmp_path_factory):
    """Write the example ratings and holdout as CSV, precompute weights and return their paths."""
    base_dir = tmp_path_factory.mktemp("text")
    lines = [
        f"{user},{movie},{rating},1000"
        for (user, movie), rating in EXAMPLE_RATINGS.items()
    ]
    ratings_path = write_lines(
        base_dir / "ratings.csv", ["userId,movieId,rating,timestamp", "x", *lines]
    )
    holdout_path = write_lines(
        base_dir / "holdout.csv", [f"{u},{m}" for u, m in EXAMPLE_HOLDOUT]
    )
    precompute_similarities(
        spark, ratings_path, holdout_path, str(base_dir / "weights"), SIGNED
    )
    return ratings_path, holdout_path, str(base_dir / "weights/weights_text")


@pytest.fixture
def typed_inputs(tmp_path):
    base_dir = write_data_dir(
        tmp_path, ratings=to_rating_rows(EXAMPLE_RATINGS), holdout_pairs=EXAMPLE_HOLDOUT
    )
    return table_paths(base_dir, "ratings", "holdout_pairs")


def test_prediction_job_uses_precomputed_weights(spark, text_inputs, tmp_path):
    predict_holdout(spark, *text_inputs, str(tmp_path), SIGNED)

    assert read_text_lines(text_inputs[2])[1:3] == ["((1,3),-1.0)", "((1,4),0.5)"]
    scored_lines = read_text_lines(tmp_path / "scored_text")
    assert (
        len(scored_lines) == 9
        and scored_lines == sorted(scored_lines)
        and scored_lines[0] == "((1,5),(5.0,5.0))"
    )
    report = (tmp_path / "report.txt").read_text().splitlines()
    expected_counts = [
        ">=0 and <1: 1",
        ">=1 and <2: 0",
        ">=2 and <3: 2",
        ">=3 and <4: 3",
        ">=4: 3",
    ]
    assert report[:5] == expected_counts
    assert float(report[5].removeprefix("RMSE = ")) == pytest.approx(0.668699, abs=1e-6)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/ratings")).drop(
        "file_name"
    )
    assert as_dict(quarantine_df, 1) == {2: ("invalid user_id", "x")}


def test_trace_lists_contributing_neighbors_per_prediction(
    spark, text_inputs, tmp_path
):
    ratings_path, holdout_path, weights_path = text_inputs
    probes_path = write_lines(
        tmp_path / "probes.csv", ["movieId,userId", "6,1", "7,2", "1,8"]
    )

    trace_df, neighbors_df = trace_probes(
        spark, ratings_path, holdout_path, probes_path, weights_path, str(tmp_path)
    )

    assert as_dict(trace_df, 2) == {(1, 6): (4, 2, -3, 1.5, 2), (2, 7): (3, 0, 0, 0, 3)}
    assert as_dict(neighbors_df, 3) == {(1, 6, 3): (-1, 2), (1, 6, 4): (0.5, -2)}


def test_header_parsing_handles_reordered_columns_and_missing_timestamps(
    spark, text_inputs, tmp_path
):
    rows = list(EXAMPLE_RATINGS.items())
    dated_lines = [
        f"{movie},1000,{user},{rating}" for (user, movie), rating in rows[:9]
    ]
    write_lines(
        tmp_path / "in/a.csv",
        ["movieId,timestamp,userId,rating", *dated_lines, "99,,1,1"],
    )
    undated_lines = [f"{user},{movie},{rating}" for (user, movie), rating in rows[9:]]
    write_lines(tmp_path / "in/b.csv", ["userId,movieId,rating", *undated_lines])
    input_paths = (str(tmp_path / "in"), *text_inputs[1:])

    scored_df, _ = predict_holdout(
        spark, *input_paths, str(tmp_path / "named"), by_header=True
    )

    assert_same_rows(
        scored_df, predict_holdout(spark, *text_inputs, str(tmp_path / "plain"))[0]
    )


def test_neighbor_lists_are_exported_as_sorted_text(spark, awkward_dir, tmp_path):
    input_paths = table_paths(
        awkward_dir, "ratings", "holdout_pairs", "probe_pairs", "neighbor_weights"
    )
    export_probe_neighbors(spark, *input_paths, str(tmp_path))
    expected = sorted(ReferenceQueries(awkward_dir).probe_neighbor_export())
    assert read_text_lines(tmp_path / "neighbors_text") == [
        f"(({u},{v}),{w})" for u, v, w in expected
    ]


def test_job_does_not_overwrite_existing_output(spark, typed_inputs, tmp_path):
    export_user_means(spark, *typed_inputs, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        export_user_means(spark, *typed_inputs, str(tmp_path / "out"))
    assert read_text_lines(tmp_path / "out/means_text")[:2] == ["(1,4.0)", "(2,3.0)"]


def test_rejects_table_missing_required_column(spark, tmp_path):
    path = write_parquet_rows(
        tmp_path / "w", [(1, 2, 0.5)], WEIGHTS_SCHEMA.replace("weight", "score")
    )
    with pytest.raises(ValueError, match="lacks the columns weight"):
        read_weights(spark, path)


def test_cleaned_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    clean_ratings(spark, *table_paths(awkward_dir, "ratings"), str(tmp_path))

    cleaned_df = spark.read.parquet(str(tmp_path / "ratings"))
    assert_same_rows(
        cleaned_df, run_sql(awkward_dir, f"WITH {common_sql.current()} FROM kept")
    )
    n_dropped = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .groupBy()
        .sum("n_rows")
        .first()[0]
    )
    assert (
        cleaned_df.count() + n_dropped == run_sql(awkward_dir, "FROM ratings").num_rows
    )


def test_reuses_only_committed_similarity_table(
    spark, typed_inputs, tmp_path, monkeypatch
):
    def run_stage(stage):
        return two_stage.run_two_stage(
            spark, *typed_inputs, str(tmp_path / "out"), stage
        )

    with stopped_before_completing(str(tmp_path / "out/similarities")):
        run_stage(two_stage.Stage.BOTH)
    with pytest.raises(FileNotFoundError):
        run_stage(two_stage.Stage.PREDICTION)

    assert run_stage(two_stage.Stage.SIMILARITY).count() == 7
    monkeypatch.setattr(two_stage, "user_similarities", None)
    assert run_stage(two_stage.Stage.BOTH).agg(rmse()).first()[0] == pytest.approx(
        0.816497, abs=1e-6
    )

    write_data_dir(tmp_path, holdout_pairs=EXAMPLE_HOLDOUT[:1])
    with pytest.raises(FileNotFoundError):
        run_stage(two_stage.Stage.PREDICTION)


def test_incremental_similarity_refresh_matches_full_rebuild(spark, tmp_path):
    base_ratings = make_skewed_ratings(seed=4, n_users=12)
    updates = {pair: 3.0 for pair in base_ratings if pair[0] == 0}
    updates |= {(2, 1): 0.5, (2, 24): 5.0} | {
        (99, movie): movie / 2 for movie in range(1, 7)
    }
    updated_at = BASE_TIMESTAMP + timedelta(days=1)
    events = [
        (n, *pair, rating, updated_at, updated_at)
        for n, (pair, rating) in enumerate(updates.items())
    ]
    base_dir = write_data_dir(
        tmp_path, ratings=to_rating_rows(base_ratings), rating_feed=events
    )
    rebuilt = brute_force.user_similarities(base_ratings | updates, 4)
    expected = {pair: similarity for pair, (_, similarity) in rebuilt.items()}
    table = get_similarity_table(spark, f"{base_dir}/out/store")

    changes_df = refresh_similarities(
        spark, *table_paths(base_dir, "ratings", "rating_feed"), f"{base_dir}/out"
    )

    assert {row.change for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_close(as_dict(table.read(), 2), expected)
    apply_changes(table, changes_df)
    assert_close(as_dict(table.read(), 2), expected)


@pytest.mark.parametrize(
    "first, second, stopped", [("a", "b", False), ("b", "a", True)]
)
def test_successive_refreshes_match_full_rebuild(
    spark, tmp_path, first, second, stopped
):
    base_ratings = make_skewed_ratings(seed=4, n_users=12)
    updated_at = BASE_TIMESTAMP + timedelta(days=1)
    feeds = {
        "a": {(0, 1): 0.5, (3, 2): 5.0}
        | {(99, movie): movie / 2 for movie in (1, 2, 3)},
        "b": {(0, 2): 5.0, (4, 24): 1.0}
        | {(99, movie): movie / 2 for movie in (4, 5, 6)},
    }
    (ratings_path,) = table_paths(
        write_data_dir(tmp_path, ratings=to_rating_rows(base_ratings)), "ratings"
    )

    def refresh(feed_name: str):
        events = [
            (0, *pair, rating, updated_at, updated_at)
            for pair, rating in feeds[feed_name].items()
        ]
        feed_path = write_parquet_rows(tmp_path / feed_name, events, FEED_SCHEMA)
        return refresh_similarities(spark, ratings_path, feed_path, f"{tmp_path}/out")

    with (
        stopped_before_completing(f"{tmp_path}/out/changes")
        if stopped
        else nullcontext()
    ):
        refresh(first)
    refresh(second)

    rebuilt = brute_force.user_similarities(base_ratings | feeds["a"] | feeds["b"], 4)
    actual = as_dict(get_similarity_table(spark, f"{tmp_path}/out/store").read(), 2)
    assert_close(
        actual, {pair: similarity for pair, (_, similarity) in rebuilt.items()}
    )
    assert refresh(first).isEmpty()
