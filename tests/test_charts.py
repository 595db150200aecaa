"""Tests for the movie chart and for recommending a user's unrated movies at any chart position."""

from reelkin.jobs.audience import publish_chart
from reelkin.plans.audience_sql import MOVIE_CHART_JOB
from reelkin.plans.common import table_paths
from tests.helpers import (
    as_dict,
    assert_same_rows,
    to_rating_rows,
    run_sql,
    write_data_dir,
)


def test_recommendations_for_users_who_rated_no_most_or_all_movies(
    spark, tmp_path, any_group_size
):
    stars = {(1, movie): 1 + movie % 7 / 2 for movie in range(300)}
    stars |= {(2, movie): 3 for movie in range(300) if movie not in (0, 7, 13)}
    stars |= {(3, movie): 5 for movie in range(0, 300, 2)}
    probes = [(1, 0), (2, 0), (2, 1), (3, 0), (4, 0), (5, None)]
    data_dir = write_data_dir(
        tmp_path / "data", ratings=to_rating_rows(stars), probe_pairs=probes
    )

    recommendations = publish_chart(
        spark, *table_paths(data_dir, "ratings", "probe_pairs"), f"{tmp_path}/out"
    )

    assert_same_rows(recommendations, run_sql(data_dir, MOVIE_CHART_JOB))
    assert as_dict(recommendations.groupBy("user_id").count(), 1) == {
        2: 3,
        3: 10,
        4: 10,
    }
    chart = spark.read.parquet(f"{tmp_path}/out/chart")
    assert sorted(row.chart_position for row in chart.collect()) == list(range(1, 301))
