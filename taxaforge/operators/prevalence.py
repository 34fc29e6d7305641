"""Feature filtering by prevalence within each class.

Prevalence is computed per class, so that a feature specific to one small class is not diluted by
the samples of the other classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.operators.matrix import (
    CLASS,
    FEATURE,
    SAMPLE,
    LabelledMatrix,
    SelectedMatrix,
)

DEFAULT_PREVALENCE = 0.2


def _count_presence_by_class(matrix: LabelledMatrix) -> DataFrame:
    return matrix.cells.groupBy(*FEATURE, "label").agg(F.count("*").alias("n_present"))


def compute_class_prevalence(matrix: LabelledMatrix) -> DataFrame:
    """Return the fraction of each class's samples that contain each observed feature."""
    counts_by_label = F.map_from_entries(F.collect_list(F.struct("label", "n_present")))
    n_present = F.coalesce(F.try_element_at("counts", "label"), F.lit(0))
    return (
        _count_presence_by_class(matrix)
        .groupBy(*FEATURE)
        .agg(counts_by_label.alias("counts"))
        .join(matrix.class_sizes(), "dataset")
        .select(*FEATURE, "label", n_present.alias("n_present"), "class_size")
        .withColumn("prevalence", F.col("n_present") / F.col("class_size"))
    )


def find_prevalent_features(
    matrix: LabelledMatrix, threshold: float = DEFAULT_PREVALENCE
) -> DataFrame:
    """Return features whose ``max_prevalence`` across classes is strictly above ``threshold``."""
    return (
        _count_presence_by_class(matrix)
        .join(matrix.class_sizes(), CLASS)
        .groupBy(*FEATURE)
        .agg(F.max(F.col("n_present") / F.col("class_size")).alias("max_prevalence"))
        .where(F.col("max_prevalence") > threshold)
    )


def filter_by_prevalence(
    matrix: LabelledMatrix, threshold: float = DEFAULT_PREVALENCE
) -> SelectedMatrix:
    """Keep prevalent features and the samples containing any; 0 keeps all observed features."""
    return matrix.keep_features(find_prevalent_features(matrix, threshold))


def to_relative_abundance(matrix: LabelledMatrix) -> LabelledMatrix:
    """Divide each cell by its sample's total to normalise for sequencing depth."""
    totals = matrix.cells.groupBy(*SAMPLE).agg(F.sum("abundance").alias("total"))
    normalised = matrix.cells.join(totals, SAMPLE).withColumn(
        "abundance", F.col("abundance") / F.col("total")
    )
    return LabelledMatrix(matrix.samples, normalised.drop("total"))
