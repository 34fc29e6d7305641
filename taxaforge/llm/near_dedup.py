"""Near-duplicate document detection with b-bit MinHash and locality-sensitive hashing (LSH).

Documents that share an LSH bucket are candidates. A similarity estimate from their packed
signatures filters out most of them, and the rest are verified on their full shingle sets. No step
materializes all pairs in a bucket, so a group of a million duplicates costs a million rows:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   representative proceeds.
2. Each bucket member is compared with the member that has the smallest id. This merges most groups.
3. Buckets that still contain multiple groups are split into tiles of bounded size. Within each
   tile, signatures identify the members that may match another group. Shingle sets are fetched
   only for those members, and only edges that merge two groups are emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_matrix
from taxaforge.functions.numeric import ceil_div, hash_bucket
from taxaforge.llm.components import (
    to_edges,
    build_label_lookup,
    connected_components,
    merge_labels,
    relabel,
)
from taxaforge.llm.corpus import (
    attach,
    join_summaries,
    key_columns,
    select_keyed_texts,
    map_texts,
)
from taxaforge.llm.minhash import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, MinHash
from taxaforge.llm.words import ranges
from taxaforge.operators.joins import HotKeys
from taxaforge.workspace import checkpoint, store

# A tile holds two blocks of about this many shingles each. A fixed overhead is added per member,
# which also bounds the number of members.
BLOCK_SHINGLES = 500_000
_MEMBER_SHINGLES = 200
# A large bucket's representative is salted across tasks and compared with this many sets per salt.
SETS_PER_SALT = 5_000
_SEAT = ["doc_id", "group", "block", "partner"]
_ROWS_AT_ONCE = 64


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented by its distinct five-word shingles, with ASCII letters lowercased;
    a shorter text forms a single shingle. Documents are linked if their Jaccard similarity is at
    or above the threshold. ``component_id`` is the smallest id in the connected component, and
    that document is kept.

    Text is never truncated. Null texts and texts without words are never linked. Rows with the
    same id are treated as one document, but each row is returned. Rows with a null id are never
    linked and are kept with a null component. Other columns are ignored, and empty input produces
    an empty result.
    """
    texts = select_keyed_texts(docs).drop("text_hash")
    sketches = store(map_texts(texts, minhash.sketches, SKETCH_SCHEMA))
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = _filter_shared_keys(valid_sketches, "set_hash").where(
        F.col("first") < F.col("doc_id")
    )
    duplicates = checkpoint(duplicates.select("set_hash", "doc_id", "first"))
    representatives = attach(
        valid_sketches, duplicates.drop("first"), "left_anti", ["set_hash", "doc_id"]
    )
    banded = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members = checkpoint(_filter_shared_keys(banded, "bucket"))

    candidates = attach(
        texts, members.select("doc_id").distinct(), "left_semi", ["doc_id"]
    )
    shingle_sets = store(map_texts(candidates, minhash.sets, SHINGLE_SET_SCHEMA))
    signatures = valid_sketches.select("doc_id", "signature")

    star_edges = _verify_candidate_pairs(
        to_edges(members, "first", "doc_id"), signatures, shingle_sets, minhash
    )
    edges = checkpoint(to_edges(duplicates, "first", "doc_id").union(star_edges))
    labels = build_label_lookup(connected_components(edges))
    labeled_members = relabel(
        members.withColumn("group", F.col("doc_id")), "group", labels
    )
    cross_edges = _find_cross_group_edges(
        _assign_tiles(checkpoint(labeled_members)), signatures, shingle_sets, minhash
    )
    if not cross_edges.isEmpty():
        labels = build_label_lookup(
            merge_labels(
                labels.frame, build_label_lookup(connected_components(cross_edges))
            )
        )

    self_labeled = sketches.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return relabel(self_labeled, "component_id", labels).withColumn(
        "kept", is_representative
    )


def one_per_group(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, one per id, with all columns."""
    groups = find_near_duplicate_groups(docs, minhash).where(
        F.col("doc_id").isNotNull()
    )
    row_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = checkpoint(row_counts.where(~F.col("kept") | (F.col("count") > 1)))
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("row"))
    deduplicated = attach(
        keyed_docs, affected_ids.select("doc_id"), "left_anti", ["doc_id"]
    ).select("row")
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        rows_by_id = attach(keyed_docs, duplicate_ids, "left_semi", ["doc_id"]).groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(F.min_by("row", "text_hash")).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _filter_shared_keys(frame: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the smallest id as ``first``."""
    key_stats = frame.groupBy(key).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    shared_keys = checkpoint(
        key_stats.where(F.col("first") < F.col("last")).drop("last")
    )
    return join_summaries(frame, shared_keys, [key])


def _verify_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return distinct ``(low, high)`` pairs that pass the estimated and exact Jaccard checks."""
    pairs = checkpoint(pairs.distinct())
    hot_keys = HotKeys(pairs.groupBy("low").count(), ["low"], SETS_PER_SALT)

    def join_endpoints(edges: DataFrame, values: DataFrame) -> DataFrame:
        with_other = edges.select("low", "high").join(
            values.toDF("high", "other"), "high"
        )
        return hot_keys.join(with_other, values.toDF("low", "one"))

    n_differing = minhash.count_differing(F.col("one"), F.col("other"))
    candidates = join_endpoints(pairs, signatures).where(
        minhash.is_plausible(n_differing)
    )
    sizes = [
        F.size(col).cast("long")
        for col in (F.array_intersect("one", "other"), "one", "other")
    ]
    return (
        join_endpoints(candidates, shingle_sets)
        .where(minhash.is_similar(*sizes))
        .select("low", "high")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members of multi-group buckets to tiles so that every cross-group pair shares a tile.

    A bucket's largest group by weight occupies the last blocks, which need not be compared with
    each other.
    """
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum(F.col("n_shingles") + _MEMBER_SHINGLES).alias("weight"),
        F.count("*").alias("count"),
    )
    bucket_layouts = group_weights.groupBy("bucket").agg(
        F.sum("count").alias("count"),
        F.max_by("group", "weight").alias("heaviest"),
        ceil_div(F.max("weight"), BLOCK_SHINGLES).alias("n_heavy"),
        ceil_div(F.sum("weight") - F.max("weight"), BLOCK_SHINGLES).alias("n_light"),
    )
    n_light = F.col("n_light")
    n_heavy = F.col("n_heavy")
    is_heavy = F.col("group") == F.col("heaviest")
    heavy_block = n_light + hash_bucket(n_heavy, "doc_id")
    n_partners = F.when(is_heavy, n_light).otherwise(n_light + n_heavy)
    tile_key = F.struct(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        join_summaries(
            members, checkpoint(bucket_layouts.where(n_light > 0)), ["bucket"]
        )
        .withColumn(
            "block",
            F.when(is_heavy, heavy_block).otherwise(hash_bucket(n_light, "doc_id")),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(tile_key.alias("tile"), *_SEAT)
    )


def _find_cross_group_edges(
    tiles: DataFrame, signatures: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough ``(low, high)`` edges to merge all groups that are connected within a tile."""

    def collect_by_tile(assignments: DataFrame) -> DataFrame:
        members = F.collect_list(F.struct(*assignments.drop("tile").columns)).alias(
            "members"
        )
        return assignments.groupBy("tile").agg(members).drop("tile")

    signature_tiles = collect_by_tile(tiles.join(signatures, "doc_id"))
    # The same documents often collide in several bands, so deduplicate tiles to compare them once.
    pruned_tiles = signature_tiles.mapInArrow(
        partial(_prune_tiles, minhash), signature_tiles.schema
    ).distinct()
    keyed_tiles = pruned_tiles.withColumn("tile", F.unhex(F.md5(F.to_json("members"))))
    shingle_tiles = collect_by_tile(
        keyed_tiles.select("tile", F.inline("members")).join(shingle_sets, "doc_id")
    )
    return checkpoint(
        shingle_tiles.mapInArrow(
            partial(_find_edges_in_batches, minhash), "low long, high long"
        )
    )


def _candidate_pair_mask(minhash: MinHash, members: pa.StructArray) -> np.ndarray:
    """Return a mask of the cross-group pairs assigned to this tile that pass the estimate."""
    groups, blocks, partners = (members.field(name).to_numpy() for name in _SEAT[1:])
    signatures = to_matrix(members.field("signature"))
    is_candidate = (groups[:, None] != groups) & (partners[:, None] == blocks)
    for start in range(0, len(members), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        n_differing = minhash.count_differing_rows(signatures[rows, None], signatures)
        is_candidate[rows] &= minhash.is_plausible(n_differing)
    return is_candidate


def _prune_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the members that belong to at least one candidate pair."""
    for batch in batches:
        tiles = [tile.values for tile in batch["members"]]
        pruned = [
            tile.filter(_candidate_pair_mask(minhash, tile).any(axis=1))
            for tile in tiles
        ]
        offsets = np.unique(np.cumsum([0, *map(len, pruned)], dtype=np.int32))
        members = pa.concat_arrays([tile.sort(by="doc_id") for tile in pruned])
        yield pa.record_batch({"members": pa.ListArray.from_arrays(offsets, members)})


def _find_edges_in_batches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = {
            edge
            for tile in batch["members"]
            for edge in _find_edges_in_tile(minhash, tile.values)
        }
        low, high = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"low": low, "high": high})


def _find_edges_in_tile(
    minhash: MinHash, members: pa.StructArray
) -> Iterator[tuple[int, int]]:
    groups = np.array(members.field("group"))
    is_candidate = _candidate_pair_mask(minhash, members)
    sizes = members.field("shingles").value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = members.field("shingles").flatten().dictionary_encode().indices.to_numpy()
    in_current = np.zeros(len(codes), bool)
    for i in range(1, len(members)):
        candidates = np.flatnonzero(is_candidate[i, :i] & (groups[:i] != groups[i]))
        if not len(candidates):
            continue
        current_codes = codes[starts[i] : starts[i] + sizes[i]]
        lengths = sizes[candidates]
        in_current[current_codes] = True
        in_both = in_current[codes[ranges(starts[candidates], lengths)]]
        in_current[current_codes] = False
        n_common = np.add.reduceat(
            in_both, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        matches = candidates[minhash.is_similar(n_common, sizes[i], lengths)]
        min_group, *merged_groups = np.union1d(groups[matches], groups[i]).tolist()
        groups[np.isin(groups, merged_groups)] = min_group
        yield from ((min_group, group) for group in merged_groups)
