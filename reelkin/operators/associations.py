"""Association rule mining and recommendation: 'users who liked these movies also liked that one'.

Unlike the other models, rules need no user profile: a few likes are enough to apply them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    min_by,
    struct,
    try_divide,
)

from reelkin.columns import RATING_KEY
from reelkin.functions.salting import salt_bucket_count, assign_salt, explode_salts
from reelkin.operators.cleaning import distinct_users
from reelkin.operators.grouping import top_k_per_group
from reelkin.operators.itemsets import MAX_LIKES_PER_TASK, mine_frequent_itemsets
from reelkin.operators.partitioning import fan_out_partitions, prepare_for_skew_join
from reelkin.operators.recommendation import LIKED_FROM, LIST_LENGTH
from reelkin.sources.workspace import materialize

RULES_SCHEMA = (
    "liked_movie_ids array<bigint>, movie_id bigint, n_liked bigint, n_both bigint, "
    "confidence double, lift double"
)

_USERS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class RuleSettings:
    """The minimum rating that counts as a like, and a rule's minimum support and confidence."""

    liked_from: float = LIKED_FROM
    min_users: int = 10
    min_confidence: float = 0.5


def mine_association_rules(
    ratings: DataFrame,
    settings: RuleSettings = RuleSettings(),
    likes_per_task: int = MAX_LIKES_PER_TASK,
) -> DataFrame:
    """Mine association rules from deduplicated ratings, with the columns of ``RULES_SCHEMA``.

    ``n_liked`` users like all of ``liked_movie_ids`` (the antecedent), and ``n_both`` of them also
    like ``movie_id`` (the consequent). Confidence is ``n_both / n_liked``. Lift is the confidence
    divided by the consequent's support among users with at least one like. Redundant rules are not
    pruned: a rule is kept even if a subset of its antecedent also yields one.
    """
    likes = materialize(
        ratings.filter(col("rating") >= settings.liked_from).select(RATING_KEY)
    )
    itemsets = materialize(
        mine_frequent_itemsets(likes, settings.min_users, likes_per_task)
    )
    movie_support = itemsets.filter("size(movie_ids) = 1").selectExpr(
        "movie_ids[0]", "n_users"
    )
    n_users_with_likes = likes.agg(count_distinct("user_id")).scalar()
    return (
        itemsets.filter("size(movie_ids) > 1")
        .selectExpr("movie_ids", "n_users AS n_both", "explode(movie_ids) AS movie_id")
        .selectExpr(
            "array_remove(movie_ids, movie_id) AS liked_movie_ids", "movie_id", "n_both"
        )
        .join(itemsets.toDF("liked_movie_ids", "n_liked"), "liked_movie_ids")
        .withColumn("confidence", expr("n_both / n_liked"))
        .filter(col("confidence") >= settings.min_confidence)
        .join(materialize(movie_support.toDF("movie_id", "n_movie")), "movie_id")
        .withColumn("lift", col("confidence") * n_users_with_likes / col("n_movie"))
        .select(
            "liked_movie_ids", "movie_id", "n_liked", "n_both", "confidence", "lift"
        )
    )


def recommend_from_rules(
    rules: DataFrame,
    ratings: DataFrame,
    n: int = LIST_LENGTH,
    liked_from: float = LIKED_FROM,
) -> DataFrame:
    """Recommend the top ``n`` unrated movies for each user from association rules.

    Both inputs should be materialized, and ``ratings`` must be deduplicated. A rule matches a user
    who likes every movie in its antecedent. Each movie is ranked by its best matching rule: highest
    confidence, then highest support, then lowest ``liked_movie_ids``. Ties between movies are
    broken by ascending id.
    """
    likes = ratings.filter(col("rating") >= liked_from).select(RATING_KEY)
    rule_sort_key = struct(-col("confidence"), -col("n_both"), "liked_movie_ids")
    rule_struct = struct("liked_movie_ids", "n_both", "confidence")
    candidates = (
        _match_rules_to_users(rules, likes)
        .groupBy(RATING_KEY)
        .agg(min_by(rule_struct, rule_sort_key).alias("rule"))
        .join(ratings, RATING_KEY, "left_anti")
        .select(*RATING_KEY, "rule.*")
    )
    top_n = top_k_per_group(
        candidates, "user_id", [desc("confidence"), desc("n_both"), "movie_id"], n
    )
    return top_n.select(
        "user_id", "rank", "movie_id", "liked_movie_ids", "n_both", "confidence"
    )


def validate_rules(
    rules: DataFrame,
    training: DataFrame,
    held_out: DataFrame,
    liked_from: float = LIKED_FROM,
) -> DataFrame:
    """Add n_tested, n_confirmed and their ratio, ``holdout_confidence``, to materialized rules.

    A held-out rating of a rule's consequent tests the rule if its user likes all of
    ``liked_movie_ids`` in training, and confirms the rule if it is a like. Rules are selected for
    high training confidence, so that metric is biased upward; holdout confidence is not. It is null
    for untested rules.
    """
    test_user_ratings = training.join(
        prepare_for_skew_join(distinct_users(held_out)), "user_id", "left_semi"
    )
    likes = materialize(
        test_user_ratings.filter(col("rating") >= liked_from).select(RATING_KEY)
    )
    rule_key = ["liked_movie_ids", "movie_id"]
    holdout_counts = (
        _match_rules_to_users(rules, likes, held_out)
        .join(held_out, RATING_KEY)
        .groupBy(rule_key)
        .agg(
            count("*").alias("n_tested"),
            count_if(col("rating") >= liked_from).alias("n_confirmed"),
        )
    )
    return (
        rules.join(holdout_counts, rule_key, "left")
        .fillna(0, ["n_tested", "n_confirmed"])
        .withColumn("holdout_confidence", try_divide("n_confirmed", "n_tested"))
    )


def _match_rules_to_users(
    rules: DataFrame, likes: DataFrame, target_pairs: DataFrame | None = None
) -> DataFrame:
    """Join each rule to the users who like every movie in its antecedent.

    Only users who like the antecedent's least-liked movie are checked. If ``target_pairs`` is
    given, matches are restricted to its (user, consequent movie) pairs.
    """
    like_counts = materialize(likes.groupBy(col("movie_id").alias("liked")).count())
    likes = likes.withColumnRenamed("movie_id", "liked")
    n_blocks = salt_bucket_count(col("count"), _USERS_PER_BLOCK)
    rule_columns = ["liked_movie_ids", "movie_id", "n_both", "confidence"]
    salted_rules = (
        rules.select(*rule_columns, explode("liked_movie_ids").alias("liked"))
        .join(like_counts, "liked")
        .groupBy(rule_columns)
        .agg(
            F.min(struct("count", "liked")).alias("rarest"), count("*").alias("n_known")
        )
        .filter("n_known = size(liked_movie_ids)")
        .select(*rule_columns, "rarest.*")
        .withColumn("block", explode_salts(n_blocks))
    )
    salted_likes = likes.join(like_counts, "liked").withColumn(
        "block", assign_salt("user_id", n_blocks)
    )
    join_key = ["liked", "block"]
    n_partitions = fan_out_partitions(likes)
    candidates = salted_rules.repartition(n_partitions, *join_key).join(
        salted_likes.repartition(n_partitions, *join_key), join_key
    )
    if target_pairs is not None:
        candidates = candidates.join(target_pairs, RATING_KEY, "left_semi")
    return (
        candidates.select(
            "user_id", *rule_columns, explode("liked_movie_ids").alias("liked")
        )
        .join(likes, ["user_id", "liked"], "left_semi")
        .groupBy("user_id", *rule_columns)
        .count()
        .filter("count = size(liked_movie_ids)")
    )
