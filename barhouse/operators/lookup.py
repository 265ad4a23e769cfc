"""Skew-aware joins between a large DataFrame and a lookup table."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.frames import lane
from barhouse.scratch import materialize_with_metrics

# Spark compares its broadcast threshold with compressed file sizes. The same rows are several times larger in memory.
MEMORY_EXPANSION_FACTOR = 4
ROWS_PER_SALT = 250_000
# Caps the broadcast list of salted keys. Any key past the cap has under 0.01% of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000


class Lookup:
    """The smaller side of a join, materialized once with its row count and estimated size.

    It is broadcast only if that size is within a limit derived from
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, and hot keys are salted
    across several tasks. Set ``unique`` to skip hot key detection when keys are unique on both sides.

    Named aggregates passed as ``metrics`` are computed in the same pass and exposed in ``self.figures``.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str] = ("series",),
        rows_per_salt: int | None = None,
        unique: bool = False,
        **metrics: Column,
    ):
        self.facts, self.figures = materialize_with_metrics(
            lookup_df,
            count=F.count("*"),
            size=F.sum(_estimate_row_bytes(lookup_df)),
            **metrics,
        )
        self.keys = list(join_keys)
        self.rows_per_salt = rows_per_salt or ROWS_PER_SALT
        self.unique = unique
        self.count: int = self.figures["count"]
        self.fits_in_memory: bool = self.count == 0 or self.figures[
            "size"
        ] <= _get_broadcast_threshold(lookup_df.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table on the join keys and an optional extra condition."""
        if self.fits_in_memory:
            return _equi_join(df, F.broadcast(self.facts), self.keys, how, condition)
        hot_keys_df = None if self.unique else self._hot_keys(df)
        if hot_keys_df is None:
            return _equi_join(df, self.facts, self.keys, how, condition)

        def with_salt_counts(side_df: DataFrame) -> DataFrame:
            return (
                side_df.select("*", self._key_hash())
                .join(F.broadcast(hot_keys_df), "_key", "left")
                .fillna(1, "_salts")
            )

        salted_df = with_salt_counts(
            df.withColumn("_salt", F.xxhash64(lane(), *df.columns))
        )
        salted_df = salted_df.select(
            *df.columns, F.pmod("_salt", "_salts").alias("_salt")
        )
        replicated_df = with_salt_counts(self.facts).select(
            *self.facts.columns, F.expr("explode(sequence(0, _salts - 1)) AS _salt")
        )
        return _equi_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how, condition
        ).drop("_salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame | None:
        """Return the hash and salt count of each key with too many rows for one task, or None if there are none."""
        salt_counts_df = df.groupBy(self._key_hash()).agg(
            F.ceil(F.count("*") / self.rows_per_salt).alias("_salts")
        )
        top_keys_df = (
            salt_counts_df.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        hot_keys_df, metrics = materialize_with_metrics(top_keys_df, count=F.count("*"))
        return hot_keys_df if metrics["count"] else None

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the lookup table's types so that equal keys hash the same on both sides."""
        dtypes = dict(self.facts.dtypes)
        return F.xxhash64(
            *(F.col(key).try_cast(dtypes[key]) for key in self.keys)
        ).alias("_key")


def _equi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return df.join(lookup_df, join_keys, how)
    key_aliases = {key: f"_fact_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
        condition,
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    size_exprs = [str(16 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"8 * coalesce(octet_length(to_json(`{name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return (
        MEMORY_EXPANSION_FACTOR
        * int(number)
        * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    )
