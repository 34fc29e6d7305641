"""Test the column expressions and generic operators shared by the jobs."""

import csv
import itertools
import re
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from taxaforge import workspace
from taxaforge.functions.arrays import count_at_most, to_dense_array
from taxaforge.functions.delimited import join_fields, split_fields
from taxaforge.functions.numeric import normal_quantile, normal_quantiles
from taxaforge.learning.splits import Fold, Split
from taxaforge.operators.joins import HotKeys, LookupTable
from taxaforge.operators.neighbours import nearest_neighbours
from taxaforge.operators.ordering import OrderedGroups
from taxaforge.sources.named_files import encode_folder_name, folder_name_of
from tests import naive
from tests.tables import assert_same_rows, collect_rows


def test_split_fields_matches_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('a,"', repeat=size)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_fields(F.col("line"), ",")).collect():
        # An unclosed quote makes csv.reader consume the next line as part of the same record.
        records = list(csv.reader([line, "next"]))
        assert fields == (records[0] if len(records) == 2 else None), line


def test_long_quoted_lines_round_trip(spark):
    line = join_fields("\t", F.repeat(F.lit('a"\t'), 100_000), F.lit(None), F.lit(1.5))
    wide_line = F.concat(line, F.repeat(F.lit('\t"0"'), 80_000))
    fields = spark.range(1).select(split_fields(wide_line, "\t")).first()[0]
    assert fields == ['a"\t' * 100_000, "", "1.5", *["0"] * 80_000]


def test_converts_sparse_rows_to_dense_arrays(spark):
    rows = [([(0, 1.0), (3, 2.0)],), ([(1, 5.0), (2, 6.0)],), ([],), (None,)]
    df = spark.createDataFrame(rows, "row array<struct<index: int, value: double>>")
    dense = [
        row[0] for row in df.select(to_dense_array(F.col("row"), F.lit(4))).collect()
    ]
    assert dense == [[1, 0, 0, 2], [0, 5, 6, 0], [0] * 4, [0] * 4]


def test_count_at_most_matches_searchsorted(spark):
    sorted_values = [1, 3, 3, 4, 8, 9, 9, 12]
    counts_df = spark.range(14).select(
        count_at_most(F.lit(sorted_values), F.col("id"), len(sorted_values))
    )
    expected = np.searchsorted(sorted_values, range(14), side="right")
    assert [row[0] for row in counts_df.collect()] == expected.tolist()


def test_normal_quantiles_match_the_standard_library(spark):
    levels = [1e-7, 1e-3, 0.024, 0.025, 0.3, 0.5, 0.9, 0.976, 1 - 1e-7]
    expected = pytest.approx(
        [NormalDist().inv_cdf(level) for level in levels], abs=1e-8
    )
    assert (
        spark.range(1).select(F.transform(F.lit(levels), normal_quantile)).first()[0]
        == expected
    )
    assert normal_quantiles(np.array(levels)) == expected


@given(size=st.integers(1, 60), outer=st.integers(0, 9), inner=st.integers(0, 4))
def test_inner_folds_partition_outer_training_set(size, outer, inner):
    outer_train_indices = np.flatnonzero(
        naive.assign_folds(np.zeros(size), 10) != outer
    )
    is_inner_test = naive.assign_folds(np.zeros(len(outer_train_indices)), 5) == inner
    split = Split(Fold(outer, 10), Fold(inner, 5))
    train_mask, test_mask = split.masks(np.arange(size), np.full(size, size))
    assert (
        np.flatnonzero(test_mask).tolist()
        == outer_train_indices[is_inner_test].tolist()
    )
    assert (
        np.flatnonzero(train_mask).tolist()
        == outer_train_indices[~is_inner_test].tolist()
    )
    assert split.training_sizes(np.array(size)) == train_mask.sum()


def test_skewed_group_is_scanned_in_multiple_ranges(spark, as_if_large):
    df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 290, F.lit(0)).alias("key")
    )
    groups = OrderedGroups.of(df, ["key"], "id")
    assert groups.ranged.where("key = 0").select("_range").distinct().count() > 4
    scanned_df = groups.scan({"sum": F.col("id")}, following=["id"]).rows.where(
        "key = 0"
    )
    assert sorted(scanned_df.select("id", "sum", "sum_total", "next_id").collect()) == [
        (i, sum(range(i + 1)), sum(range(291)), i + 1 if i < 290 else None)
        for i in range(291)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    large_df = spark.range(400).select(
        "id", F.least(F.col("id") % 9, F.lit(4)).alias("key")
    )
    tags = [(4, "hot"), (4, "twice"), (1, "a"), (7, "unused")]
    small_df = spark.createDataFrame(tags, ["key", "tag"])
    lookup = LookupTable(small_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(
        lookup.onto(large_df, how), collect_rows(large_df.join(small_df, "key", how))
    )


def test_neighbours_are_exact_across_cells_tiles_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.integers(0, 9, (100, 3)), np.ones((50, 3))]) / 10
    groups = {"large": points, "tiny": points[:2]}
    rows = [
        (group, f"{i:03}", vector.tolist(), "any")
        for group, vectors in groups.items()
        for i, vector in enumerate(vectors)
    ]
    df = spark.createDataFrame(rows, ["group", "id", "values", "label"])
    neighbours_df = nearest_neighbours(df, df, 4)
    assert sorted(
        neighbours_df.select("group", "id", "neighbour_no", "neighbour_id").collect()
    ) == [
        (group, f"{i:03}", rank, f"{neighbour_index:03}")
        for group, vectors in groups.items()
        for i, order in enumerate(
            np.argsort(((vectors[:, None] - vectors) ** 2).sum(2), stable=True)
        )
        for rank, neighbour_index in enumerate(order[:4], 1)
    ]


def test_approximate_search_reaches_target_recall_on_unclustered_data(spark):
    vectors = np.random.default_rng(2).normal(size=(4300, 40))
    rows = [("g", str(i), vector.tolist(), "any") for i, vector in enumerate(vectors)]
    schema = "group string, id string, values array<double>, label string"
    queries_df, points_df = (
        workspace.create_literal_df(spark, subset, schema)
        for subset in (rows[:300], rows[300:])
    )
    kth_distances = np.sort(naive.euclidean_distances(vectors[:300], vectors[300:]))[
        :, 4
    ]
    neighbours = nearest_neighbours(queries_df, points_df, 5, recall=0.95).collect()
    assert len(neighbours) == 5 * 300
    assert (
        0.92
        < np.mean(
            [row.distance <= kth_distances[int(row.id)] + 1e-9 for row in neighbours]
        )
        < 1
    )


def test_lookup_size_estimate_includes_strings_and_arrays(spark):
    nested = F.array(
        F.struct(F.repeat(F.lit("é"), 1000), F.sequence(F.lit(1), F.lit(500)))
    )
    lookup = LookupTable(spark.range(10).withColumn("nested", nested), ["id"])
    assert 60_000 < lookup.measured["n_bytes"] < 62_000


def test_folder_names_are_safe_unique_and_match_in_spark_and_python(spark):
    values = ["", ".", "..", "_x", "a/b", "a b", "a+b", "a%2Fb", "é*~", "x" * 300]
    df = workspace.create_literal_df(spark, zip(values), "value string")
    names = [name for (name,) in df.select(encode_folder_name("value")).collect()]
    assert names == list(map(folder_name_of, values)) and len(set(names)) == len(values)
    assert all(
        re.fullmatch(r"[%a-z0-9][\w%.-]{0,199}", name, re.ASCII) for name in names
    )


def test_checkpoints_use_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.get_shared_folder(spark)


def test_missing_observation_metrics_fall_back_to_aggregation(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: {}))
    _, metrics = workspace.checkpoint_and_measure(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}


def test_local_fallback_folder_is_rejected_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_local_fallback_folder("yarn")


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(6000).withColumn("key", key)
    counts_df = skewed_df.groupBy("key").count()
    joined_df = HotKeys(counts_df, ["key"]).join(skewed_df, counts_df.hint("merge"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 6000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1200
    )
