"""Tests that the preset comparison shuffles fewer rows than there are neighbour terms."""

from reelkin.plans.evaluation import preset_comparison
from tests.clubs import N_HELD_OUT, N_TERMS, write_cohort_tables
from tests.helpers import as_dict
from tests.shuffles import count_shuffles, session_without_broadcast_joins


def test_preset_comparison_shuffles_fewer_rows_than_neighbor_terms(spark, tmp_path):
    input_dir = write_cohort_tables(spark, tmp_path)

    with count_shuffles(spark) as shuffle_metrics:
        results_df = preset_comparison(
            session_without_broadcast_joins(spark), input_dir
        )
        supported_counts = as_dict(results_df.select("method", "n_supported"), 1)

    expected_by_preset = dict.fromkeys(("positive", "signed", "strong"), N_HELD_OUT)
    assert supported_counts == expected_by_preset | {"user_mean": 0}
    assert 0 < shuffle_metrics.n_rows < N_TERMS
