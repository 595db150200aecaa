"""Key salting for skewed joins, which spreads a large group across multiple tasks.

Use ``assign_salt`` on one side of a join and ``explode_salts`` on the other. Joining on the key and
the salt then gives the same rows as joining on the key alone. A small group has a single salt
bucket, so only large groups are replicated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, explode, lit, pmod, sequence, xxhash64


def salt_bucket_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets a group needs at about ``bucket_size`` rows each."""
    return ceil(group_size / bucket_size).cast("int")


def assign_salt(id_col: str, n_buckets: Column) -> Column:
    """Hash ``id_col`` to a salt bucket. The result is deterministic across task retries."""
    return pmod(xxhash64(id_col), n_buckets).cast("int")


def explode_salts(n_buckets: Column) -> Column:
    """Generate one row per salt bucket. ``n_buckets`` must be at least 1."""
    return explode(sequence(lit(0), n_buckets - 1))
