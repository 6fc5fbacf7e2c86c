"""Physical table layout: partitioning, bucketing, sort order and file size."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.functions.labels import is_one_of, standardise
from smeltery.functions.times import from_epoch_millis, utc_date, utc_month
from smeltery.model.tables import Table
from smeltery.model.vocabulary import DOMAINS
from smeltery.operators.frames import with_columns
from smeltery.runtime.sizes import compression, is_small, get_small_job_parallelism

REGION_BUCKETS = 16

# The partition column for tables that are hash-bucketed by a key column.
BUCKET = "bucket"


def domain_folder(domain: str) -> str:
    """Map a domain to a partition. Unknown values share one, so dirty data adds no partitions."""
    label = standardise(domain)
    return f"if({is_one_of(label, DOMAINS)}, {label}, 'other')"


def hash_bucket(value: str, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({value}), {num_buckets}))"


def region_bucket(region_id: str) -> str:
    """Hash a region id to a bucket, since the number of orphaned ids grows with the data."""
    return hash_bucket(region_id, REGION_BUCKETS)


_TRANSFORMS = {
    "day": utc_date,
    "day_of_millis": lambda millis: utc_date(from_epoch_millis(millis)),
    "month": utc_month,
    "domain": domain_folder,
    "region": region_bucket,
}


class Partition(NamedTuple):
    """A partition column ``name``, derived by applying ``transform`` to the ``source`` column.

    The source column is retained in the data files because partition paths cannot distinguish
    null from an empty string.
    """

    name: str
    transform: str
    source: str


def partition_by_time(table: Table) -> Partition:
    """Partition a source table on its time column: daily if high-volume, otherwise monthly."""
    if table.is_busy:
        return Partition("event_date", "day", table.time_column)
    return Partition("yyyymm", "month", table.time_column)


@dataclass(frozen=True)
class Layout:
    """The name and physical layout of a stored table.

    Attributes:
        partitions: Partition columns. The first is the unit of overwrite and expiry.
        sort: Sort order within each file.
        key: Primary key columns, for tables that support upserts.
        version: Columns that determine which row wins when keys match. If empty, the last
            write wins.
        max_rows_per_file: Maximum rows per file, or 0 for no limit.
        keeps_deletes: Retain tombstones so that an older row cannot restore a deleted key.
        bucketed_by: A key column to hash-bucket the table by, instead of other partitioning.
        buckets: Number of buckets. The warehouse sets this from the table's size.
        dense: Use slower but stronger compression for large writes.
    """

    name: str
    partitions: tuple[Partition, ...] = ()
    sort: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    max_rows_per_file: int = 0
    keeps_deletes: bool = False
    bucketed_by: str | None = None
    buckets: int = 1
    dense: bool = False

    @classmethod
    def from_json(cls, data: dict) -> "Layout":
        partitions = tuple(Partition(*spec) for spec in data["partitions"])
        tuple_fields = {name: tuple(data[name]) for name in ("sort", "key", "version")}
        return cls(**{**data, **tuple_fields, "partitions": partitions})

    @property
    def folder_columns(self) -> list[str]:
        return [spec.name for spec in self.partitions]

    def with_row_limit(self, rows_per_file: int) -> "Layout":
        """Return a copy of this layout with at most ``rows_per_file`` rows in each file."""
        limit = min(rows_per_file, self.max_rows_per_file or rows_per_file)
        return replace(self, max_rows_per_file=limit)

    def with_buckets(self, num_buckets: int) -> "Layout":
        partitions = (
            (Partition(BUCKET, "hash", self.bucketed_by),) if num_buckets > 1 else ()
        )
        return replace(self, partitions=partitions, buckets=num_buckets)

    def with_folder_columns(self, df: DataFrame) -> DataFrame:
        partition_exprs = {spec.name: self._folder_of(spec) for spec in self.partitions}
        return with_columns(df, **partition_exprs) if partition_exprs else df

    def prunable(self, df: DataFrame) -> DataFrame:
        """Add predicates that enable partition pruning on hashed partition columns.

        The predicates hold for every row. Given a filter such as ``region_id = 'x'``, Spark's
        constant propagation reduces the matching predicate to a partition filter.
        """
        for spec in self.partitions:
            if spec.transform in ("region", "hash"):
                df = df.filter(f"{spec.name} = {self._folder_of(spec)}")
        return df

    def write(self, df: DataFrame, location: str) -> None:
        """Write a DataFrame to a new directory. It must already have its partition columns."""
        output_df = self._by_folder(df) if self.partitions else df
        if self.sort:
            output_df = output_df.sortWithinPartitions(*self.folder_columns, *self.sort)
        writer = output_df.write.option("maxRecordsPerFile", self.max_rows_per_file)
        writer = writer.options(**compression(df, self.dense))
        writer.partitionBy(*self.folder_columns).parquet(location)

    def _folder_of(self, spec: Partition) -> str:
        if spec.transform == "hash":
            return hash_bucket(spec.source, self.buckets)
        return _TRANSFORMS[spec.transform](spec.source)

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one file and large ones span several tasks."""
        if is_small(df):
            # File creation dominates the runtime, and a rebalance would do it all in one task.
            return df.repartition(get_small_job_parallelism(df), *self.folder_columns)
        return df.hint("rebalance", *self.folder_columns)
