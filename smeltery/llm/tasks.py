"""Helpers for running this package's Python code in Spark tasks on batches of bounded size."""

import io
import pathlib
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import smeltery
from smeltery.llm.arrays import changes
from smeltery.runtime.scratch import create_shared_folder

# A batch of output rows: equal-length arrays or lists, keyed by column name.
Columns = Mapping[str, object]

_BLOCK_SIZE = 2**21

# Per-row overhead added to the text length, so that blocks of empty texts are also bounded.
_ROW_SIZE = 512

_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns keyed by name."""
    _ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Spark keeps idle workers alive, and Arrow's pool would otherwise retain their freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    text_col: str = "text",
) -> DataFrame:
    """Apply a function to each block of a DataFrame, as split by :func:`iter_text_blocks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_blocks(batches, text_col)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to each group of rows, sorted by ``order``. Keys must be non-null integers.

    The caller must limit group sizes. Unlike ``applyInArrow``, this sends many small groups to
    Python in a single batch.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(
        grouped, lambda batches: map(func, _iter_groups(batches, keys)), schema
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of about 2 million bytes or ids of ``text_col``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[text_col].type)
            else pc.binary_length
        )
        lengths = length_func(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        block_ids = np.cumsum(lengths + _ROW_SIZE) // _BLOCK_SIZE
        for start, end in pairwise([*np.flatnonzero(changes(block_ids)), len(batch)]):
            yield batch.slice(start, end - start)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(changes(*key_columns)), len(batch)]
        ):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package so executors can import it even if it is only installed on the driver."""
    sc = spark.sparkContext
    package_dir = pathlib.Path(smeltery.__file__).parent
    # If the package was loaded from an archive, Spark already distributes it.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_shared_folder(spark, "code")
    sc.addPyFile(str(folder.publish(f"{folder.name}.zip", zip_buffer.getvalue())))
    _shipped_app_ids.add(sc.applicationId)
