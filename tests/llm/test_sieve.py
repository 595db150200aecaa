"""The Bloom filter has no false negatives and avoids shuffling most non-matching rows."""

import pytest

from reelkin.llm import sieve


@pytest.mark.parametrize(
    "max_words, most_mistaken", [(2**21, 50), (250, 500), (1, 49_000)]
)
def test_split_has_no_false_negatives(spark, monkeypatch, max_words, most_mistaken):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(50_000).selectExpr("id", "string(id) AS text")

    splits = sieve.split_by_bloom_filter(df, session.range(0, 50_000, 50))

    candidates, unmatched = (split.toArrow()["id"].to_pylist() for split in splits)
    assert sorted(candidates + unmatched) == list(range(50_000))
    assert (
        all(row_id % 50 for row_id in unmatched)
        and len(candidates) <= 1_000 + most_mistaken
    )
    for split in splits:
        assert "BroadcastHashJoin" in split._jdf.queryExecution().sparkPlan().toString()


def test_empty_key_set_yields_no_candidates(spark):
    candidates, unmatched = sieve.split_by_bloom_filter(
        spark.range(3).selectExpr("nullif(id, 0) AS id"), spark.range(0)
    )
    assert (candidates.count(), unmatched.count()) == (0, 3)
