"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.scratch import spill

# Broadcast join threshold, compared against a conservative estimate of in-memory size.
BROADCAST_BYTES = 32 * 1024**2
# Texts are keyed by id and content hash, so results are never joined to a different text with the same id.
TEXT_KEY = ["doc_id", "version"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_version() -> Column:
    return F.xxhash64("text")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``TEXT_KEY`` columns and the full, sanitized ``text`` of each row."""
    return docs_df.select(
        F.col("doc_id").cast("long"),
        text_version().alias("version"),
        sanitize_text().alias("text"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared storage and read it back.

    This truncates its lineage, so upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spill(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within ``BROADCAST_BYTES``.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    size_exprs = [F.lit(16 * len(df.columns)).cast("long")]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(F.zeroifnull(F.octet_length(name)))
        elif dtype.startswith("array"):
            size_exprs.append(F.zeroifnull(F.array_size(name)) * 64)
        elif dtype.startswith("struct"):
            size_exprs.append(F.zeroifnull(F.octet_length(F.to_json(name))) * 2)
    estimated_bytes = df.agg(F.zeroifnull(F.sum(sum(size_exprs)))).first()[0]
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized ``right_df`` using null-safe equality. Each join key appears once in the result."""
    key_aliases = {key: unique_column_name(left_df, f"fact_{key}") for key in join_keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left_df.join(
        broadcast_if_small(right_df.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())


def exclude_by_id(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``doc_id``, preserving all columns."""
    return null_safe_join(
        docs_df, materialize(excluded_df.select("doc_id")), ["doc_id"], "left_anti"
    )


def exclude_by_text_key(
    docs_df: DataFrame, excluded_df: DataFrame, version: Column
) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``doc_id`` and ``version``, preserving all columns."""
    version_col = unique_column_name(docs_df, "version")
    keys_df = materialize(
        excluded_df.select("doc_id", F.col("version").alias(version_col)).distinct()
    )
    return null_safe_join(
        docs_df.withColumn(version_col, version),
        keys_df,
        ["doc_id", version_col],
        "left_anti",
    ).drop(version_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """Sample up to ``most`` rows with the lowest key hashes. The sample does not depend on partitioning."""
    normalized_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**53)) / 2**53
    # Pre-filter so that roughly ``most`` rows reach the global limit, regardless of the number of tasks.
    fraction = (1.2 * most + 100) / max(df.count(), 1)
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(most)


def running_total(
    df: DataFrame, order: Sequence[Column | str], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the global cumulative sum of ``amount`` in ``order``, including the current row.

    Rows are range-partitioned and summed within each partition. Only the partition totals go through a single task.
    """
    window_frame = (Window.unboundedPreceding, Window.currentRow)
    # Range boundaries are resampled on each evaluation, so materialize to keep partition assignments stable.
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(
        Window.orderBy("_range").rowsBetween(*window_frame)
    ) - F.col("_total")
    local_cumsum = F.sum(amount).over(
        Window.partitionBy("_range").orderBy(*order).rowsBetween(*window_frame)
    )
    offsets_df = F.broadcast(totals_df.select("_range", offset.alias("_earlier")))
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, (F.col("_earlier") + local_cumsum).alias(name)
    )
