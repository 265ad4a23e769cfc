"""Generic DataFrame utilities for schemas and keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.schemas import BAR, Columns


class SchemaError(ValueError):
    """Raised when rows violate their table's schema or key constraint."""


def conform_to_schema(
    df: DataFrame, columns: Columns = BAR, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Match columns by name and cast them. Missing columns become null; unknown ones raise ``SchemaError``."""
    source_names = {(aliases or {}).get(name, name): name for name in df.columns}
    if len(source_names) < len(df.columns):
        raise SchemaError(f"A column is given twice in {df.columns}")
    if unknown_names := [name for name in source_names if name not in columns]:
        raise SchemaError(
            f"Unknown columns {unknown_names}; the known ones are {list(columns)}"
        )
    source_exprs = {
        name: f"`{source_names[name]}`" if name in source_names else "NULL"
        for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constants. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    Spark pushes a filter below a projection by inlining the column's whole expression,
    which would parse each row several times. It does not push filters below a generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def lane() -> Column:
    """Return the row's input partition ID as a salt that can differ even between exact duplicates.

    A task retried after executor loss reads the same partition. Unlike with a random salt, every
    row is routed the same way on retry, so none is lost or duplicated.
    """
    return F.spark_partition_id()


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def top_n_per_group(
    df: DataFrame, n: int, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    For ``n`` up to 1,000, Spark applies the limit to each group before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the null or duplicate values of ``key_cols``, with any ``extra_aggs`` computed for each."""
    violation = F.when(any_null(key_cols), "null_key").when(
        F.count("*") > 1, "repeated_key"
    )
    grouped_df = df.groupBy(*key_cols).agg(
        violation.alias("violation"), F.count("*").alias("row_count"), *extra_aggs
    )
    return grouped_df.filter(F.isnotnull("violation"))
