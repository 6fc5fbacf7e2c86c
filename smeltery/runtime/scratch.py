"""Materialise intermediate results in the cluster's shared directory.

Writing an intermediate result truncates its lineage in a way that survives executor loss, and
gives the optimizer accurate size statistics.
"""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime.paths import OwnPath, Path
from smeltery.runtime.sizes import compression, is_small

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_dir: ContextVar[OwnPath | None] = ContextVar(
    "scratch_space", default=None
)
_is_dense: ContextVar[bool] = ContextVar("scratch_is_dense", default=False)


def create_shared_folder(spark: SparkSession, label: str) -> OwnPath:
    """Return a unique directory path that all executors can access."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        root = _get_local_temp_folder()
    return Path(spark, root).new_child(f"smeltery-{label}-")


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="smeltery-")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back.

    The files are deleted when the enclosing :func:`scratch_space` exits. Without one, they
    persist like a checkpoint until the shared directory is cleaned up.
    """
    return _materialise_in(_active_scratch_dir.get(), rows)


def materialise_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is read more than once, unless recomputing it is cheaper."""
    return rows if is_small(rows) else materialise(rows)


@contextmanager
def scratch_space(
    spark: SparkSession, dense: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store tables materialised within the block in a scratch directory that is deleted on exit.

    Yields a function for materialising results that must outlive the block. With ``dense``,
    large tables use slower but stronger compression.
    """
    parent_dir = _active_scratch_dir.get()
    scratch_dir = create_shared_folder(spark, "scratch")
    dir_token = _active_scratch_dir.set(scratch_dir)
    dense_token = _is_dense.set(dense)
    try:
        yield functools.partial(_materialise_in, parent_dir)
    finally:
        _active_scratch_dir.reset(dir_token)
        _is_dense.reset(dense_token)
        scratch_dir.remove()


def _materialise_in(space: OwnPath | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    table_path = str(
        space.new_child("table-") if space else create_shared_folder(spark, "table")
    )
    rows.write.options(**compression(rows, _is_dense.get())).parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)
