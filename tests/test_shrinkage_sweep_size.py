"""Tests that the shrinkage sweep shuffles fewer rows than the number of terms it aggregates."""

from reelkin.plans.evaluation import shrinkage_sweep
from tests.clubs import N_HELD_OUT, N_TERMS, write_cohort_tables
from tests.helpers import as_dict
from tests.shuffles import count_shuffles, session_without_broadcast_joins


def test_shrinkage_sweep_limits_shuffle_size_for_user_cohorts(spark, tmp_path):
    data_dir = write_cohort_tables(spark, tmp_path)

    with count_shuffles(spark) as shuffle_metrics:
        results_df = shrinkage_sweep(session_without_broadcast_joins(spark), data_dir)
        supported_counts = as_dict(results_df.select("shrinkage", "n_supported"), 1)

    assert supported_counts == dict.fromkeys((0, 2, 5, 10, 25, 100), N_HELD_OUT)
    assert 0 < shuffle_metrics.n_rows < N_TERMS
