"""Community detection for colocating closely related users or movies in the same task.

Communities are found by label propagation (Raghavan, Albert and Kumara, 2007). They only affect
partitioning: poor communities increase shuffle volume but never change a job's result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, mode, shiftright

from reelkin.functions.salting import salt_bucket_count, assign_salt
from reelkin.operators.partitioning import prepare_for_skew_join
from reelkin.sources.workspace import materialize


def with_community(members: DataFrame, edges: DataFrame, max_size: int) -> DataFrame:
    """Add an integer ``community`` to ``members``, which has a key and a ``size``, and materialize it.

    ``edges`` has two columns: the member key and a value that members can share. The caller must
    exclude hot keys from both. A community whose total size exceeds ``max_size`` is split into
    consecutively numbered parts of about that size.
    """
    key, shared_key = edges.columns
    labelled = edges.withColumn(
        "label", F.min(F.hash(key)).over(Window.partitionBy(shared_key))
    )
    for partition_key in (key, shared_key, key):
        mode_label = mode("label", deterministic=True).over(
            Window.partitionBy(partition_key)
        )
        labelled = labelled.withColumn("label", mode_label)
    return _split_oversized_communities(
        members, labelled.select(key, "label").distinct(), max_size
    )


def with_known_community(
    members: DataFrame, assignments: DataFrame, max_size: int
) -> DataFrame:
    """Like ``with_community``, but reuse the distinct (key, ``community``) rows of an earlier run."""
    key, community = assignments.columns
    return _split_oversized_communities(
        members, assignments.select(key, F.hash(community).alias("label")), max_size
    )


def _split_oversized_communities(
    members: DataFrame, labels: DataFrame, max_size: int
) -> DataFrame:
    key, _ = labels.columns
    labelled = materialize(
        members.join(labels, key, "left").withColumn(
            "label", shiftright(coalesce("label", F.hash(key)), 1)
        )
    )
    part_counts = labelled.groupBy("label").agg(
        salt_bucket_count(F.sum("size"), max_size).alias("n_parts")
    )
    community = col("label") + assign_salt(key, coalesce("n_parts", lit(1)))
    joined = labelled.join(
        prepare_for_skew_join(part_counts.filter("n_parts > 1")), "label", "left"
    )
    return materialize(joined.select(*members.columns, community.alias("community")))
