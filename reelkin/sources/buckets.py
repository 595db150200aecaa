"""Hash-bucketed Parquet tables in which a key lookup reads about one page.

The key hash determines a row's bucket (its partition directory) and its ``key_slot``, the sort key
within each file. A lookup is an ordinary filter on that column. Predicate pushdown and Parquet page
statistics skip the other pages, so I/O scales with the number of keys rather than the table size.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftleft, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from reelkin.functions.bitmaps import bloom_prefilter
from reelkin.sources.filesystem import exists, read_text, get_size_bytes, write_text

_BUCKET = "key_bucket"
_SLOT = "key_slot"
_SLOT_BITS = 40
_LAYOUT = "_layout.json"
_MIN_BUCKETS = 8

_PAGE_ROWS = 1_024
_PAGE_BYTES = 16 * _PAGE_ROWS

# Disable dictionary encoding: reading one page would require loading the whole dictionary.
_SMALL_PAGES = {
    "parquet.page.row.count.limit": str(_PAGE_ROWS),
    "parquet.block.size": str(2**25),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

# Parquet skips pages by value for IN lists up to this threshold, and by min/max range above it.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_LIST = 32
_KEYS_PER_SCAN = 1_024
_MAX_SCANS = 64


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table and its bucket layout. Without ``keys``, the table is unbucketed."""

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    n_buckets: int = 1
    n_bytes: int = 0

    @classmethod
    def write(cls, df: DataFrame, path: str, keys: Sequence[str]) -> Self:
        """Write one bucket per shuffle partition. Only hot keys span multiple files."""
        spark = df.sparkSession
        n_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
        )
        table = cls(spark, path, df.schema, keys, n_buckets)
        # Hashes do not compress, so recompute them after the shuffle.
        partitioned = df.repartitionByRange(table._slot(), xxhash64(*df.columns))
        bucketed = partitioned.withColumns(
            {_BUCKET: table._bucket(), _SLOT: table._slot()}
        )
        sorted_df = bucketed.sortWithinPartitions(_BUCKET, _SLOT)
        sorted_df.write.options(**_SMALL_PAGES).parquet(path, partitionBy=_BUCKET)
        layout = {
            "keys": list(keys),
            "n_buckets": n_buckets,
            "n_bytes": get_size_bytes(spark, path),
        }
        write_text(spark, f"{path}/{_LAYOUT}", json.dumps(layout))
        return replace(table, **layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: str) -> Self:
        """Open a table using its saved layout metadata, if any."""
        layout_path = f"{path}/{_LAYOUT}"
        layout = (
            json.loads(read_text(spark, layout_path))
            if exists(spark, layout_path)
            else {}
        )
        return cls(spark, path, schema, **layout)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan([self.path]).drop(_SLOT)

    def near(self, wanted: DataFrame) -> DataFrame:
        """Return a superset of the rows whose keys are in the materialized DataFrame ``wanted``.

        If the key count exceeds the table's page count or a fixed limit, the keys are not collected
        to the driver. Their buckets are instead scanned in full, which is no slower at that size,
        and prefiltered with a Bloom filter.
        """
        if not self.keys or not set(self.keys) <= set(wanted.columns):
            return self.read()
        max_keys = min(
            max(self.n_bytes // _PAGE_BYTES, _KEYS_PER_LIST),
            _MAX_SCANS * _KEYS_PER_SCAN,
        )
        slots = sorted(
            slot
            for (slot,) in wanted.select(self._slot()).distinct().take(max_keys + 1)
        )
        if not 0 < len(slots) <= max_keys:
            buckets = wanted.select(self._bucket()).distinct().collect()
            candidates = self._scan_buckets(bucket for (bucket,) in buckets).drop(_SLOT)
            return bloom_prefilter(candidates, wanted.select(*self.keys))
        if int(self.spark.conf.get(_LIST_SETTING)) < _KEYS_PER_LIST:
            self.spark.conf.set(_LIST_SETTING, _KEYS_PER_LIST)
        scans = (
            self._scan_buckets({slot >> _SLOT_BITS for slot in batch}).filter(
                _build_slot_predicate(batch)
            )
            for batch in batched(slots, _KEYS_PER_SCAN)
        )
        return reduce(DataFrame.union, scans).drop(_SLOT)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.n_buckets))

    def _slot(self) -> Column:
        """Prefix the key hash with the bucket ID so page ranges never overlap across buckets."""
        hash_bits = shiftrightunsigned(xxhash64(*self.keys), 64 - _SLOT_BITS)
        return shiftleft(self._bucket(), _SLOT_BITS) + hash_bits

    def _scan_buckets(self, buckets: Iterable[int]) -> DataFrame:
        bucket_paths = (f"{self.path}/{_BUCKET}={bucket}" for bucket in buckets)
        return self._scan([path for path in bucket_paths if exists(self.spark, path)])

    def _scan(self, paths: list[str]) -> DataFrame:
        schema_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        reader = self.spark.read.schema(f"{schema_ddl}, {_SLOT} bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)


def _build_slot_predicate(slots: Sequence[int]) -> str:
    """Build a binary-search predicate over sorted slots, with IN lists small enough to push down."""
    if len(slots) <= _KEYS_PER_LIST:
        return f"{_SLOT} IN ({', '.join(f'{slot}L' for slot in slots)})"
    low = slots[: len(slots) // 2]
    high = slots[len(slots) // 2 :]
    below = f"{_SLOT} < {high[0]}L"
    above = f"{_SLOT} >= {high[0]}L"
    return f"({below} AND {_build_slot_predicate(low)} OR {above} AND {_build_slot_predicate(high)})"
