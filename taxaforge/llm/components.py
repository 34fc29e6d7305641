"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.operators.joins import LookupTable
from taxaforge.workspace import checkpoint, checkpoint_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the edges ``(low, high)``, where ``low < high``.

    Returns ``node`` and ``label``, the smallest node in its component. The smallest nodes
    themselves are omitted. Each iteration makes every node's smallest neighbour its parent and
    contracts the resulting trees into their roots. The number of iterations is logarithmic, and
    neighbours are only aggregated, never collected into adjacency lists.
    """
    labels = None
    while True:
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("label")
        )
        roots = _resolve_roots(build_label_lookup(parents))
        labels = (
            _select_labels(roots)
            if labels is None
            else checkpoint(merge_labels(labels, roots))
        )
        relabelled = relabel(relabel(edges, "low", roots), "high", roots)
        contracted = to_edges(relabelled, "low", "high").distinct()
        edges, metrics = checkpoint_and_measure(contracted, n=F.count("*"))
        if not metrics["n"]:
            return labels


def to_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalise node pairs to ``(low, high)`` edges, dropping self-loops."""
    return pairs.where(F.col(src_col) != F.col(dst_col)).select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )


def build_label_lookup(labels: DataFrame, **aggregates: Column) -> LookupTable:
    """Materialize the labels as a lookup table for ``relabel``, computing any ``aggregates``."""
    return LookupTable(labels, ["node"], **aggregates)


def relabel(df: DataFrame, column: str, labels: LookupTable) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged.

    The root of a large component can be a hot join key. The lookup table handles this skew.
    """
    keyed = df.select(F.col(column).alias("node"), F.struct("*").alias("row"))
    updated_row = F.col("row").withField(column, F.coalesce("label", "node"))
    return labels.onto(keyed, "left").select(updated_row.alias("row")).select("row.*")


def merge_labels(labels: DataFrame, updates: LookupTable) -> DataFrame:
    """Merge the components in ``labels`` according to ``updates`` and return all labels."""
    return relabel(labels, "label", updates).unionByName(_select_labels(updates))


def _select_labels(lookup: LookupTable) -> DataFrame:
    return lookup.frame.select("node", "label")


def _resolve_roots(parents: LookupTable) -> LookupTable:
    """Map each node of a forest to its root by pointer jumping, doubling the distance each step."""
    while True:
        jumped = relabel(
            _select_labels(parents).withColumn("before", F.col("label")),
            "label",
            parents,
        )
        parents = build_label_lookup(
            jumped, moved=F.count_if(F.col("label") != F.col("before"))
        )
        if not parents.measured["moved"]:
            return parents
