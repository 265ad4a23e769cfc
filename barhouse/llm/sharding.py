"""Assign documents to shards with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Slot counts differ by at most one between shards, and adding or removing a shard reassigns few other documents.
"""

import hashlib
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table. Supports 10,000 shards at 100 slots each, which balances them to within 1%.
MAX_SLOTS = 1_048_573


def numbered_shards(num_shards: int) -> list[str]:
    return [f"{index:05d}" for index in range(num_shards)]


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table defined by shard names and a prime number of slots.

    Keep the slot count fixed when adding or removing shards.
    """

    shards: Sequence[str]
    slots: int = DEFAULT_SLOTS

    def __post_init__(self):
        if not self.shards or len(set(self.shards)) < len(self.shards):
            raise ValueError("There must be at least one shard, and no name twice")
        if not max(len(self.shards), 2) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"There must be a slot for every shard, and from 2 to {MAX_SLOTS} slots"
            )
        if any(
            self.slots % divisor == 0
            for divisor in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be prime, which {self.slots} is not"
            )

    def owners(self) -> list[str]:
        """Return the shard for each slot. Shards are assigned their next preferred free slot in round-robin order."""
        preferences = {shard: self._preferences(shard) for shard in sorted(self.shards)}
        shard_by_slot: dict[int, str] = {}
        for shard in islice(cycle(preferences), self.slots):
            shard_by_slot[
                next(slot for slot in preferences[shard] if slot not in shard_by_slot)
            ] = shard
        return [shard_by_slot[slot] for slot in range(self.slots)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with one (``slot``, ``shard``) row per slot."""
        owners = F.from_json(F.lit(json.dumps(self.owners())), "array<string>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )

    def _preferences(self, shard: str):
        """Generate slots in the shard's preference order. A prime table size guarantees a permutation."""
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        step = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return (slot % self.slots for slot in count(offset, step))


def assign_shards(
    docs: DataFrame, table: ShardTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns it, without a shuffle.

    Assignment depends only on the key: texts may be null, empty or long, and neither a dominant source nor heavily
    duplicated text skews the shards. Rows with equal keys, including null, go to the same shard. Existing ``slot``
    and ``shard`` columns are replaced, and empty input returns no rows.
    """
    slot = F.pmod(F.xxhash64(key_col), F.lit(table.slots)).cast("int")
    lookup = F.broadcast(table.to_frame(docs.sparkSession))
    docs_with_slot = docs.withColumn("slot", slot).drop("shard")
    return docs_with_slot.join(lookup, docs_with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key_col: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple tasks."""
    assign_shards(docs, table, key_col).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
