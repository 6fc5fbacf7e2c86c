"""Pair each document with the next in id order, avoiding a single-partition window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from smeltery.llm import documents
from smeltery.llm.literals import json_literal
from smeltery.runtime.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 32
_MIN_SLICE_ROWS = 32
_POSITION_SCHEMA = "struct<has_id: boolean, id: long, tie: long>"


def slice_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition documents by ascending id into slices for use with :func:`lead_in_slice`.

    Returns ``doc_id``, ``text``, ``slice``, ``place`` (row number in the slice) and ``is_borrowed``.
    Each slice ends with a copy of the next slice's first row, flagged ``is_borrowed``; the last
    slice wraps around to the first. Null ids sort first, and ties are broken by a hash of the text.
    """
    position = struct(
        isnotnull("doc_id").alias("has_id"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("tie"),
    )
    rows = docs.select(documents.doc_id(), documents.valid_text()).withColumn(
        "position", position
    )
    boundaries = _sample_slice_boundaries(rows)
    boundaries_col = json_literal(
        [boundary.asDict() for boundary in boundaries], f"array<{_POSITION_SCHEMA}>"
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundaries_col, index + step) <= col("position"), index + step
        ).otherwise(index)

    step_sizes = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    with_slice_index = rows.withColumn(
        "own", aggregate(lit(step_sizes), lit(0), binary_search_step)
    )
    is_boundary = get(boundaries_col, col("own")) == col("position")
    overlap_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    sliced = with_slice_index.withColumn(
        "is_borrowed", explode(overlap_flags)
    ).withColumn(
        "slice",
        pmod(col("own") - col("is_borrowed").cast("int"), max(len(boundaries), 1)),
    )
    # Order by doc_id itself to prevent column pruning, so all consumers reuse the same shuffle.
    slice_window = Window.partitionBy("slice").orderBy(
        "is_borrowed", "doc_id", "position.tie"
    )
    row_number = F.row_number().over(slice_window).alias("place")
    return sliced.select("doc_id", "text", "slice", row_number, "is_borrowed")


def lead_in_slice(column: str) -> Column:
    """Return the column's value in the next document. Only valid where ``is_borrowed`` is false."""
    return lead(column).over(Window.partitionBy("slice").orderBy("place"))


def _sample_slice_boundaries(rows: DataFrame) -> list:
    """Return the minimum position plus a hash sample targeting a fixed count per shuffle partition."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    rows_per_slice = max(rows.count() // num_slices, _MIN_SLICE_ROWS)
    sampled_position = when(xxhash64("position") % rows_per_slice == 0, col("position"))
    min_position, samples = rows.agg(
        F.min("position"), collect_set(sampled_position)
    ).first()
    return sorted({min_position, *samples} - {None})
