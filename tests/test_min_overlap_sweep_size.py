"""Tests that the minimum-overlap sweep shuffles fewer rows than there are neighbour terms."""

from reelkin.plans.evaluation import min_overlap_sweep
from tests.clubs import N_HELD_OUT, N_TERMS, write_cohort_tables
from tests.helpers import as_dict
from tests.shuffles import count_shuffles, session_without_broadcast_joins


def test_min_overlap_sweep_shuffles_fewer_rows_than_neighbor_terms(spark, tmp_path):
    input_dir = write_cohort_tables(spark, tmp_path)

    with count_shuffles(spark) as shuffle_metrics:
        results_df = min_overlap_sweep(
            session_without_broadcast_joins(spark), input_dir
        )
        supported_counts = as_dict(results_df.select("min_shared", "n_supported"), 1)

    assert supported_counts == dict.fromkeys((3, 4, 5, 8), N_HELD_OUT) | dict.fromkeys(
        (12, 20), 0
    )
    assert 0 < shuffle_metrics.n_rows < N_TERMS
