"""Per-feature value distributions that account for the implicit zeros of a sparse matrix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.numeric import ceil_div, quantile_levels, floor_div
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.matrix import FEATURE, LabelledMatrix
from taxaforge.operators.ordering import OrderedGroups
from taxaforge.workspace import checkpoint

# Together these bound the relative rank error of an approximate quantile at 0.0006.
SKETCH_STEPS = 2000
SKETCH_ACCURACY = 10_000


def _get_dataset_sizes(matrix: LabelledMatrix) -> DataFrame:
    return matrix.classes.frame.where(F.col("label_code") == 0).select(
        "dataset", "n_samples"
    )


class ValueCounts:
    """The sample count ``n`` of each distinct ``value``, per feature identified by ``keys``.

    Read counts have low cardinality, so this table is much smaller than the matrix. The methods
    do not rely on that: a high-cardinality feature is still distributed across many tasks.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str]):
        self.frame = checkpoint(frame.select(*keys, "value", "n"))
        self.keys = list(keys)

    @classmethod
    def of(cls, matrix: LabelledMatrix) -> ValueCounts:
        """Count the values of every feature with at least one positive cell in ``matrix``."""
        by_value = matrix.cells.groupBy(*FEATURE, F.col("abundance").alias("value"))
        positive_counts = by_value.agg(F.count("*").alias("n"))
        zero_counts = (
            positive_counts.groupBy(*FEATURE)
            .agg(F.sum("n").alias("n_present"))
            .join(_get_dataset_sizes(matrix), "dataset")
            .withColumns(
                {"value": F.lit(0.0), "n": F.col("n_samples") - F.col("n_present")}
            )
            .where(F.col("n") > 0)
        )
        return cls(
            positive_counts.unionByName(zero_counts.select(*positive_counts.columns)),
            FEATURE,
        )

    def ranges(self) -> DataFrame:
        """Return each feature's ``n_values``, ``min_value``, ``max_value`` and ``mean_value``."""
        min_value = F.min("value")
        max_value = F.max("value")
        mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
        return self.frame.groupBy(*self.keys).agg(
            F.sum("n").alias("n_values"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            F.when(min_value == max_value, min_value)
            .otherwise(mean)
            .alias("mean_value"),
        )

    def moments(self) -> DataFrame:
        """Return ``ranges`` plus the population ``std_value``, using two passes for accuracy."""
        ranges = LookupTable(self.ranges(), self.keys)
        sum_of_squares = F.sum(F.col("n") * (F.col("value") - F.col("mean_value")) ** 2)
        return (
            ranges.onto(self.frame)
            .groupBy(*ranges.frame.columns)
            .agg(F.sqrt(sum_of_squares / F.sum("n")).alias("std_value"))
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        ordered = OrderedGroups.of(self.frame, self.keys, "value")
        return ordered.scan({"up_to": F.col("n")}, following=["value"]).rows

    def landmarks(
        self, n_quantiles: int, at_most_one_per_sample: bool = False
    ) -> DataFrame:
        """Compute exact quantiles at ``n_quantiles`` evenly spaced levels from 0 to 1.

        Quantile j linearly interpolates the sorted values at position j(n-1)/(n_quantiles-1). A
        run of equal quantiles is one row: the value ``landmark``, ``low_level`` and ``high_level``.
        """
        n_values = F.col("up_to_total")
        n_levels = (
            F.least(n_values, F.lit(n_quantiles))
            if at_most_one_per_sample
            else F.lit(n_quantiles)
        )
        steps, span = F.col("steps"), F.col("span")
        first_rank = F.col("up_to") - F.col("n")
        last_rank = F.col("up_to") - 1
        is_largest = F.col("next_value").isNull()
        # Compare positions as integers so a quantile that falls on a data point equals it exactly.
        indexed = self._ranked.withColumns(
            {
                "steps": F.greatest(n_levels - 1, F.lit(1)),
                "span": F.greatest(n_values - 1, F.lit(1)),
            }
        ).withColumns(
            {
                "first_no": ceil_div(first_rank * steps, span),
                "last_no": F.when(is_largest, steps).otherwise(
                    floor_div(last_rank * steps, span)
                ),
                "next_no": ceil_div(F.col("up_to") * steps, span),
            }
        )
        first_idx = F.col("first_no")
        last_idx = F.col("last_no")
        next_idx = F.col("next_no")

        def build_run(quantile: Column, low_idx: Column, high_idx: Column) -> Column:
            return F.struct(
                quantile.alias("landmark"),
                (low_idx / steps).alias("low_level"),
                (high_idx / steps).alias("high_level"),
            )

        def interpolate(quantile_idx: Column) -> Column:
            fraction = (quantile_idx * span - last_rank * steps) / steps
            gap = F.col("next_value") - F.col("value")
            return build_run(
                F.col("value") + fraction * gap, quantile_idx, quantile_idx
            )

        exact_runs = F.when(
            first_idx <= last_idx,
            F.array(build_run(F.col("value"), first_idx, last_idx)),
        )
        interpolated_runs = F.when(
            ~is_largest & (last_idx + 1 < next_idx),
            F.transform(F.sequence(last_idx + 1, next_idx - 1), interpolate),
        )
        runs = F.concat(
            F.coalesce(exact_runs, F.array()), F.coalesce(interpolated_runs, F.array())
        )
        return indexed.select(*self.keys, F.inline(runs))

    def quartiles(self) -> DataFrame:
        """Return each feature's exact ``q25`` and ``q75``."""

        def get_quantile(level: float) -> Column:
            contains_level = F.lit(level).between(
                F.col("low_level"), F.col("high_level")
            )
            return F.max(F.when(contains_level, F.col("landmark")))

        by_feature = self.landmarks(5).groupBy(*self.keys)
        return by_feature.agg(
            get_quantile(0.25).alias("q25"), get_quantile(0.75).alias("q75")
        )


def approximate_quantiles(matrix: LabelledMatrix, n_quantiles: int) -> DataFrame:
    """Estimate ``n_quantiles`` quantiles per feature from mergeable sketches, without sorting.

    Only positive cells are sketched; ranks are offset by the number of zeros. The first and last
    quantiles are the exact minimum and maximum.
    """
    levels = quantile_levels(SKETCH_STEPS)
    sketches = matrix.cells.groupBy(*FEATURE).agg(
        F.percentile_approx("abundance", levels, SKETCH_ACCURACY).alias("steps"),
        F.count("*").alias("n_present"),
        F.min("abundance").alias("smallest"),
        F.max("abundance").alias("largest"),
    )
    quantile_idx = F.col("landmark_no")
    n_samples = F.col("n_samples")
    n_present = F.col("n_present")
    rank = F.greatest(ceil_div(quantile_idx * n_samples, n_quantiles - 1), F.lit(1))
    positive_rank = rank - (n_samples - n_present)
    quantile = (
        F.when(positive_rank <= 0, 0.0)
        .when(positive_rank == 1, F.col("smallest"))
        .when(positive_rank == n_present, F.col("largest"))
        .otherwise(
            F.get(
                "steps", floor_div(positive_rank * SKETCH_STEPS, n_present).cast("int")
            )
        )
    )
    return (
        sketches.join(_get_dataset_sizes(matrix), "dataset")
        .withColumn(
            "landmark_no", F.explode(F.sequence(F.lit(0), F.lit(n_quantiles - 1)))
        )
        .select(*FEATURE, "landmark_no", quantile.alias("landmark"))
    )
