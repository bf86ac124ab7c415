"""A Parquet table with upsert support. Spark writes one directory per batch, partitioned by key bucket."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework.functions.columns import total
from wedgework.operators.joins import sampled_hot_keys, sized_join
from wedgework.storage.folders import Folder
from wedgework.storage.scratch import SizedFrame, measure, write_measured

BUCKET_ROWS_CONF = "spark.wedgework.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
DEFAULT_COMPACTION_INTERVAL = 64

# Allowed bucket counts per commit. Once the maximum is reached, buckets grow in size instead.
_BUCKET_COUNTS = [1 << bits for bits in range(15)]


class KeyedTable:
    """A versioned table with one current row per key, supporting a single writer and concurrent readers.

    An upsert writes only its own rows to a new directory, then commits them with a marker file named after the
    version. A job that fails midway therefore leaves the latest version intact, and if two writers race for a
    version, one fails. Each row records the ``version`` that wrote it, and all versions remain readable.

    Each commit is partitioned by ``bucket``, a hash of the first key, so Spark reads only the buckets a join needs.
    The bucket count is chosen to average at most `BUCKET_ROWS_CONF` rows per bucket, which keeps lookup cost flat as
    the table grows and avoids splitting small batches into tiny files. A commit with n buckets numbers them from n.
    Every ``rewrite_every`` versions, all earlier versions are compacted into one directory to bound listing cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        rewrite_every: int = DEFAULT_COMPACTION_INTERVAL,
        folders: Sequence[str] = (),
    ) -> None:
        """``keys`` and ``values`` are DDL schema strings, e.g. ``id bigint``. Keys must not be null.

        ``folders`` lists low-cardinality leading keys to also partition by. Their values must not be empty strings.
        """
        if rewrite_every < 2:
            raise ValueError(f"rewrite_every must be at least 2, got {rewrite_every}")
        self.spark = spark
        self.path = path
        self.keys = StructType.fromDDL(keys).names if keys else []
        self.values = StructType.fromDDL(values).names
        self._schema = StructType.fromDDL(
            ", ".join(filter(None, [keys, values, "version bigint, bucket int"]))
        )
        self._rewrite_every = rewrite_every
        self._folders = list(folders)
        self._markers = Folder(spark, f"{path}/_commits")
        self._read_marker = cache(self._markers.read_marker)
        self._written: dict[int, SizedFrame] = {}

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 for a new table."""
        return max(
            (int(name) for name in self._markers.names() if name[0].isdigit()),
            default=-1,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of an earlier version."""
        commits = self._commits_up_to(version)
        base_df = self._scan(commits[:1]).drop("bucket")
        if len(commits) < 2:
            return base_df
        # The oldest commit is usually by far the largest, so filter it with an anti join instead of aggregating it.
        delta_df = self._scan(commits[1:])
        return base_df.join(
            delta_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(self.current(delta_df))

    def find(self, keys: SizedFrame, version: int | None = None) -> DataFrame:
        """Look up the current rows for ``keys``, which must be distinct."""
        return self.current(self.history_of(keys.select(*self.keys), version))

    def history(self, version: int | None = None) -> DataFrame:
        """Return the raw rows that make up a version, possibly several per key. Filter by key, then apply `current`."""
        return self._scan(self._commits_up_to(version))

    def history_of(
        self, lookup_keys: SizedFrame, version: int | None = None
    ) -> DataFrame:
        """Return the `history` rows matching ``lookup_keys``, which must contain distinct leading-key values."""
        # The row count is bounded by the number of possible partitions, regardless of how many keys are looked up.
        finest_df = lookup_keys.frame.select(
            *self._folders, self._bucket(_BUCKET_COUNTS[-1]).alias("bucket")
        ).distinct()
        candidate_buckets = F.explode(
            F.transform(
                F.lit(_BUCKET_COUNTS), lambda count: count + F.col("bucket") % count
            )
        )
        # Spark applies dynamic partition pruning only if the other side of the join has a filter.
        buckets_df = finest_df.withColumn("bucket", candidate_buckets).where(
            "bucket > 0"
        )
        df = self.history(version).join(
            F.broadcast(buckets_df), buckets_df.columns, "left_semi"
        )
        join_keys = lookup_keys.frame.columns
        matched_df = sized_join(
            df,
            lookup_keys,
            join_keys,
            "left_semi",
            hot=lambda: sampled_hot_keys(measure(df.select(*join_keys)), join_keys),
        )
        return matched_df.drop("bucket")

    def current(self, history_df: DataFrame) -> DataFrame:
        """Merge raw history rows into one current row per key."""
        value_aggs = (self._resolve(name).alias(name) for name in self.values)
        return history_df.groupBy(*self.keys).agg(
            *value_aggs, F.max("version").alias("version")
        )

    def written_in(self, version: int) -> SizedFrame:
        """Return the rows upserted in ``version``."""
        rows = self._written.get(version) or measure(self._scan([str(version)]))
        return rows.select(*self.keys, *self.values, "version")

    def upsert(self, df: DataFrame | SizedFrame) -> int:
        """Write ``df``, which must have unique keys, as the next version and return the version number.

        If the input is cheap to recompute, pass it as a `SizedFrame` to avoid writing a large batch twice.
        """
        df, rereadable = (df.frame, True) if isinstance(df, SizedFrame) else (df, False)
        version = self.version + 1
        if (
            version
            and version % self._rewrite_every == 0
            and f"before-{version}" not in self._markers.names()
        ):
            self._commit(self.read(), f"before-{version}")
        self._written = {
            version: self._commit(
                df.withColumn("version", F.lit(version)), str(version), rereadable
            )
        }
        return version

    def _resolve(self, name: str) -> Column:
        return F.max_by(name, "version")

    def _bucket(self, n_buckets: int) -> Column:
        if n_buckets == 1 or not self.keys:
            return F.lit(n_buckets)
        first_key = F.col(self.keys[0]).cast(self._schema[0].dataType)
        return (n_buckets + F.pmod(F.xxhash64(first_key), n_buckets)).cast("int")

    def _commit(self, df: DataFrame, name: str, rereadable: bool = False) -> SizedFrame:
        """Write and commit ``df``. Expensive input is counted while staged in one bucket, then rebucketed if needed."""
        staging_dir, commit_dir = (
            f"commit={name}-{uuid.uuid4().hex}" for _ in range(2)
        )
        partition_cols = [*self._folders, "bucket"]
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self._schema)
        single_bucket_df = df.withColumn("bucket", self._bucket(1)).select(*typed_cols)
        metrics = (
            {"n_folders": F.approx_count_distinct(F.xxhash64(*self._folders))}
            if self._folders
            else {}
        )
        write_staging = partial(
            write_measured,
            single_bucket_df,
            f"{self.path}/{staging_dir}",
            folders=partition_cols,
        )
        measured = (
            measure(single_bucket_df, **metrics)
            if rereadable
            else write_staging(**metrics)
        )

        bucket_capacity = int(
            self.spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS))
        ) * measured.figures.get("n_folders", 1)
        n_buckets = next(
            (
                count
                for count in _BUCKET_COUNTS
                if measured.rows <= count * bucket_capacity
            ),
            _BUCKET_COUNTS[-1],
        )
        if n_buckets == 1:
            commit_dir = staging_dir
            written = write_staging() if rereadable else measured
        else:
            bucketed_df = measured.frame.withColumn(
                "bucket", self._bucket(n_buckets)
            ).hint("rebalance", *partition_cols)
            # Sorting by key improves compression, both in the files and in every shuffle on the first key.
            written = write_measured(
                bucketed_df, f"{self.path}/{commit_dir}", self.keys, partition_cols
            )
            if not rereadable:
                Folder(self.spark, f"{self.path}/{staging_dir}").remove()
        try:
            self._markers.add_marker(name, commit_dir)
        except FileExistsError as error:
            raise RuntimeError(f"another job has written to {self.path}") from error
        return written

    def _commits_up_to(self, version: int | None) -> list[str]:
        end_version = self.version if version is None else min(version, self.version)
        markers = set(self._markers.names())
        start_version = next(
            (v for v in range(end_version, 0, -1) if f"before-{v}" in markers), 0
        )
        return [f"before-{start_version}"] * bool(start_version) + [
            str(v) for v in range(start_version, end_version + 1)
        ]

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if paths := [f"{self.path}/{self._read_marker(name)}" for name in commits]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self._schema.names)


class CounterTable(KeyedTable):
    """A keyed table of counters, where an upsert increments a key's values instead of replacing them.

    A table with no key columns always has exactly one row.
    """

    def updated_in(self, version: int) -> SizedFrame:
        """Return the keys written in ``version``, with each counter as of that version and its ``<counter>_change``."""
        written = self.written_in(version)
        change_cols = {f"{name}_change": F.col(name) for name in self.values}
        df = written.frame.withColumns(change_cols).drop("version")
        if version > 0:
            history_df = self.history_of(written.select(*self.keys), version - 1)
            sums = (total(name).alias(name) for name in (*self.values, *change_cols))
            df = (
                df.unionByName(history_df, allowMissingColumns=True)
                .groupBy(*self.keys)
                .agg(*sums)
            )
        return written.derive(df)

    def read(self, version: int | None = None) -> DataFrame:
        return self.current(self.history(version))

    def _resolve(self, name: str) -> Column:
        return total(name)
