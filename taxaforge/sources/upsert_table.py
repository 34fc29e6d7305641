"""A Parquet table that supports upserts, keeping the latest version of each key."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.numeric import hash_bucket
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import checkpoint_and_measure, create_literal_df

DEFAULT_NUM_BUCKETS = 16
_NUM_BUCKETS_CONF = "spark.taxaforge.upsertBuckets"
_MANIFEST_FILE = "buckets.json"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table, hash-bucketed by key. Upserts rewrite only the affected buckets.

    Each upsert is a run whose manifest lists the current version of every bucket. Reads scan only
    those versions, regardless of history length. Partial, repeated and out-of-order writes need
    no recovery. Concurrent writers are not supported.

    ``spark.taxaforge.upsertBuckets`` sets the number of buckets for a new table.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]

    @property
    def exists(self) -> bool:
        return self._home.latest_run() is not None

    def upsert(self, df: DataFrame) -> None:
        folders = self._folders()
        bucket = hash_bucket(len(folders), *self.keys)
        updates, metrics = checkpoint_and_measure(df, touched=F.collect_set(bucket))
        existing = self._read(folders[bucket_id] for bucket_id in metrics["touched"])
        combined = existing.unionByName(updates, allowMissingColumns=True)
        # Range partitioning limits the files per bucket but can split a large bucket across tasks.
        partitioned = combined.withColumn("bucket", bucket).repartitionByRange(
            "bucket", *self.keys
        )
        with self._home.new_run() as run:
            merged = get_latest_per_key(
                partitioned, ["bucket", *self.keys], self.version
            )
            merged.write.partitionBy("bucket").parquet(run.path("rows"))
            for bucket_id in metrics["touched"]:
                folders[bucket_id] = f"{run.name}/rows/bucket={bucket_id}"
            run.write_note(_MANIFEST_FILE, json.dumps(folders))

    def read(self) -> DataFrame:
        return self._read(self._folders())

    @property
    def _home(self) -> OutputFolder:
        return OutputFolder(self.spark, self.path)

    def _folders(self) -> list[str | None]:
        if run := self._home.latest_run():
            return json.loads(run.read_note(_MANIFEST_FILE))
        return [None] * int(
            self.spark.conf.get(_NUM_BUCKETS_CONF, str(DEFAULT_NUM_BUCKETS))
        )

    def _read(self, folders: Iterable[str | None]) -> DataFrame:
        if paths := [self._home.path(folder) for folder in folders if folder]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_literal_df(self.spark, [], self.schema)
