"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from taxaforge.functions.numeric import ceil_div, hash_bucket
from taxaforge.workspace import checkpoint_and_measure, repartition_across_cores

BROADCAST_BYTES = 32 * 2**20
# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 32
ROWS_PER_SALT = 2_000_000
# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
SALTED_KEYS = 10_000


class LookupTable:
    """A table with few rows per join key, checkpointed and sized before any join.

    It is broadcast if it is small enough. Otherwise a shuffle join is used, salting the hot keys
    of the large side. Additional ``aggregates`` are computed in the same pass and exposed in
    ``measured``.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str], **aggregates: Column):
        row_bytes = (
            estimate_value_bytes(F.struct("*"), frame.schema) + ROW_OVERHEAD_BYTES
        )
        self.frame, self.measured = checkpoint_and_measure(
            frame, n_rows=F.count("*"), n_bytes=F.sum(row_bytes), **aggregates
        )
        self.keys = list(keys)
        self.n_rows = self.measured["n_rows"]
        self.is_small = (self.measured["n_bytes"] or 0) <= BROADCAST_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it is small, for join keys that cannot be skewed."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def onto(
        self, large: DataFrame, how: str = "inner", rows_per_salt: int | None = None
    ) -> DataFrame:
        """Join ``large`` with this table; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return large.join(self.hinted, self.keys, how)
        return salted_join(
            large, self.frame, self.keys, how, rows_per_salt or ROWS_PER_SALT
        )


def estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes: a fixed-width slot plus any variable-length content."""
    slot_bytes = F.lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                slot_bytes,
            )
        case ArrayType(elementType=NumericType()):
            content_bytes = slot_bytes * F.array_size(value)
        case ArrayType():
            content_bytes = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            key_bytes = estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
            content_bytes = key_bytes + estimate_value_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return slot_bytes
    return slot_bytes + F.coalesce(content_bytes, F.lit(0))


class HotKeys:
    """Join keys with too many rows for one task, identified from a per-key ``count`` table.

    The aggregation that builds a lookup table can also produce the counts, which avoids an extra
    scan of the large side. Keys missing from the counts are still joined, without salting.
    """

    def __init__(
        self, counts: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
    ):
        self.keys = list(keys)
        n_salts = ceil_div(F.col("count"), rows_per_salt or ROWS_PER_SALT).alias(
            "_salts"
        )
        hot_keys = counts.select(*keys, n_salts).where(F.col("_salts") > 1)
        self.salts, metrics = checkpoint_and_measure(
            hot_keys.orderBy(F.desc("_salts")).limit(SALTED_KEYS), n_keys=F.count("*")
        )
        self.n_keys = metrics["n_keys"]

    def join(
        self, large: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join with each hot key's rows hashed across salts and its lookup rows replicated."""
        if not self.n_keys:
            return large.join(lookup, self.keys, how)
        n_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = df.join(F.broadcast(self.salts), self.keys, "left")
            return with_salt_counts.withColumn("_salt", salt).drop("_salts")

        salted_large = add_salt(large, hash_bucket(n_salts, *large.columns))
        replicated_lookup = add_salt(
            lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_large.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def salted_join(
    large: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Join ``large`` with ``lookup``, salting each hot key in proportion to its row count."""
    return HotKeys(large.groupBy(*keys).count(), keys, rows_per_salt).join(
        large, lookup, how
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two tables with bounded group sizes, repartitioned across all cores."""

    def group_by_keys(df: DataFrame):
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        aliased = df.select([F.col(name).alias(name) for name in df.columns])
        return repartition_across_cores(aliased, *keys).groupBy(*keys)

    return group_by_keys(left).cogroup(group_by_keys(right))
