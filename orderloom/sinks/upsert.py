"""Upserts into tables that hold the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ranking import first_per_key
from orderloom.sinks.tables import Snapshot, Writes

# The bucket count doubles once the average bucket reaches this size.
BUCKET_BYTES = 256 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated on `keys`, keeping the row with the highest `version`.

    The table is hash-partitioned by key, and an upsert rewrites the buckets that contain its
    keys. Nulls are treated as regular key values, and a null version sorts lowest.
    """

    name: str
    keys: Sequence[str]
    version: Sequence[str]

    def newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(
            rows, self.keys, [F.desc_nulls_last(c) for c in self.version]
        )

    def upsert(self, stored: Snapshot, updates_df: DataFrame) -> Writes:
        """Return the writes that merge `updates_df` into the table. The merge is idempotent."""
        num_buckets = 1 << (stored.size(self.name) // BUCKET_BYTES).bit_length()
        bucket = F.concat_ws(
            "of", F.pmod(F.xxhash64(*self.keys), num_buckets), F.lit(num_buckets)
        )
        unaffected_partitions = set()
        if num_buckets > 1:
            unaffected_partitions = {
                f"part={bucket_id}of{num_buckets}" for bucket_id in range(num_buckets)
            }
            unaffected_partitions -= {
                f"part={name}"
                for (name,) in updates_df.select(bucket).distinct().collect()
            }
        affected_folders = {
            f
            for f in stored.folders(self.name)
            if f.partition("/")[2] not in unaffected_partitions
        }
        if affected_folders:
            updates_df = stored.read(self.name, affected_folders).unionByName(
                updates_df
            )
        merged_df = self.newest(updates_df)
        if num_buckets > 1:
            merged_df = (
                merged_df.withColumn("_part", bucket)
                .hint("rebalance", "_part")
                .drop("_part")
            )
        return Writes(
            append={self.name: merged_df},
            retire=affected_folders,
            split_by={self.name: bucket},
        )
