"""Running totals, row numbers and ranks within groups of any size.

A window partitioned by group sorts the whole group in one task. This module range-partitions the
rows by sort order instead. Each partition is scanned independently, and a summary with one row
per group and partition carries the totals across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.numeric import TIE_TOLERANCE
from taxaforge.operators.joins import LookupTable
from taxaforge.workspace import checkpoint

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which is unique within a group."""

    ranged: DataFrame
    keys: tuple[str, ...]
    order: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> OrderedGroups:
        """Range-partition ``df``. The checkpoint pins the bounds, which Spark samples randomly."""
        partitioned = df.repartitionByRange(*keys, order_col).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
        return cls(checkpoint(partitioned), tuple(keys), order_col)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column and checkpoint, so that later scans do not recompute the earlier ones."""
        return replace(self, ranged=checkpoint(self.ranged.withColumn(name, value)))

    def scan(
        self, running_sums: Mapping[str, Column], following: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add running totals and lead (next row) values.

        Each entry of ``running_sums`` adds ``<name>``, its sum up to and including the current row,
        and ``<name>_total``, its sum over the group. Each column in ``following`` adds
        ``next_<column>``, which is null in a group's last row.
        """
        partition_keys = [*self.keys, _RANGE_COLUMN]
        partition_summary = self.ranged.groupBy(*partition_keys).agg(
            *[
                F.sum(value).alias(f"_sum_{name}")
                for name, value in running_sums.items()
            ],
            *[F.min_by(name, self.order).alias(f"_first_{name}") for name in following],
        )
        group_window = Window.partitionBy(*self.keys)
        by_partition = group_window.orderBy(_RANGE_COLUMN)
        preceding_partitions = by_partition.rowsBetween(Window.unboundedPreceding, -1)
        by_row = Window.partitionBy(*partition_keys).orderBy(self.order)
        running_window = by_row.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        carry_cols, output_cols = [], []
        for name, value in running_sums.items():
            carry_cols.append(
                F.sum(f"_sum_{name}")
                .over(preceding_partitions)
                .alias(f"_before_{name}")
            )
            carry_cols.append(
                F.sum(f"_sum_{name}").over(group_window).alias(f"{name}_total")
            )
            offset = F.coalesce(f"_before_{name}", F.lit(0))
            output_cols += [
                (offset + F.sum(value).over(running_window)).alias(name),
                f"{name}_total",
            ]
        for name in following:
            carry_cols.append(
                F.lead(f"_first_{name}").over(by_partition).alias(f"_after_{name}")
            )
            next_value = F.coalesce(F.lead(name).over(by_row), f"_after_{name}")
            output_cols.append(next_value.alias(f"next_{name}"))

        joined = self.ranged.join(
            partition_summary.select(*partition_keys, *carry_cols), partition_keys
        )
        return replace(self, ranged=joined.select(*self.ranged.columns, *output_cols))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, position_col: str, size_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group, and the group's size."""
    numbered = OrderedGroups.of(df, keys, order_col).scan({"_count": F.lit(1)}).rows
    return numbered.select(
        *df.columns,
        (F.col("_count") - 1).alias(position_col),
        F.col("_count_total").alias(size_col),
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending score, with a tie tolerance; null scores get null ranks.

    The rank is 1 plus the number of rows that score higher by more than ``TIE_TOLERANCE``. Each
    distinct score is sorted twice: as itself with its row count, and as a marker at the score
    plus the tolerance. The running count at the marker is the number of higher-scoring rows.
    """
    score_counts = (
        df.where(F.col(score_col).isNotNull()).groupBy(*keys, score_col).count()
    )
    is_marker = F.col("is_marker")
    sort_score = F.when(is_marker, F.col(score_col) + TIE_TOLERANCE).otherwise(
        F.col(score_col)
    )
    entries = score_counts.withColumn(
        "is_marker", F.explode(F.lit([True, False]))
    ).withColumn("place", F.struct(-sort_score, ~is_marker, score_col))
    scanned = OrderedGroups.of(entries, keys, "place").scan(
        {"n_higher": F.when(is_marker, 0).otherwise(F.col("count"))}
    )
    ranks = scanned.rows.where(is_marker).select(
        *keys, score_col, (F.col("n_higher") + 1).cast("int").alias(rank_col)
    )
    return (
        LookupTable(ranks, [*keys, score_col])
        .onto(df, "left")
        .select(*df.columns, rank_col)
    )
