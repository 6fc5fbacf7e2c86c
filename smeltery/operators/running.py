"""Running totals within groups of any size.

A plain window sends a whole group to one task. Here each large group is range-partitioned into
*slices*. Each slice gets one small carry-in row with the totals of all preceding slices, and the
window runs over one slice at a time. The data rows are still shuffled only once.

Slice boundaries are chosen by sampling. They affect task balance but never the result.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import null_safe_join
from smeltery.runtime.scratch import materialise
from smeltery.runtime.sizes import UNKNOWN_BYTES, estimate_input_bytes, is_small

SLICE_ROWS_SETTING = "spark.smeltery.rowsPerSlice"
DEFAULT_SLICE_ROWS = 20_000

# At most this many boundaries are broadcast, regardless of input size.
_MAX_SLICE_BOUNDARIES = 100_000
_SAMPLES_PER_SLICE = 8

# Estimated Parquet bytes per row, used to lower the sampling rate for very large inputs.
_TYPICAL_ROW_BYTES = 32


class MergeableAggregate(NamedTuple):
    """An aggregate that can merge partial results (``sum``, ``min`` or ``max``), and its input."""

    merge: str
    value: str


MergeableAggregates = Mapping[str, MergeableAggregate]


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: MergeableAggregates,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the first row.

    ``order`` is ascending with nulls first. Its last expression must be unique within a group.
    Large inputs are scanned up to three times, so they must be deterministic.
    """
    values_df = with_columns(
        df, **{name: agg.value for name, agg in aggregates.items()}
    )
    if not is_small(df):
        sort_keys = {f"_by_{index}": expr for index, expr in enumerate(order)}
        keyed_df = with_columns(
            with_columns(values_df, **sort_keys),
            _place=f"struct({', '.join(sort_keys)})",
        )
        sample_df = keyed_df.filter(
            f"pmod(xxhash64({order[-1]}), {_sample_stride(df)}) = 0"
        )
        if boundaries := _Cuts.among(sample_df, keys):
            running_df = _accumulate_in_slices(
                keyed_df, boundaries, list(sort_keys), aggregates
            )
            return running_df.drop("_place", *sort_keys)
    return _accumulate(values_df, keys, order, aggregates)


def merge_totals(
    df: DataFrame, keys: Sequence[str], aggregates: MergeableAggregates
) -> DataFrame:
    """Group by ``keys`` and merge the partial results in the columns named in ``aggregates``."""
    merge_exprs = {name: f"{agg.merge}({name})" for name, agg in aggregates.items()}
    return aggregate_by_key(df, keys, **merge_exprs)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: MergeableAggregates,
) -> DataFrame:
    """Replace each named column with its aggregate over the preceding rows of a bounded group."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_exprs = {
        name: f"{agg.merge}({name}) OVER ({window_spec})"
        for name, agg in aggregates.items()
    }
    return with_columns(df, **window_exprs)


def _sample_stride(df: DataFrame) -> int:
    """Return N for 1-in-N sampling, increasing the slice size if needed to cap the slice count."""
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    input_bytes = estimate_input_bytes(df)
    if input_bytes < UNKNOWN_BYTES:
        rows_per_slice = max(
            rows_per_slice, input_bytes // _TYPICAL_ROW_BYTES // _MAX_SLICE_BOUNDARIES
        )
    return max(1, rows_per_slice // _SAMPLES_PER_SLICE)


class _Cuts(NamedTuple):
    """Slice boundaries per large group: ``_cuts`` holds the ordered sort keys that start slices."""

    table: DataFrame
    keys: Sequence[str]
    most_per_group: int

    @classmethod
    def among(cls, sample_df: DataFrame, keys: Sequence[str]) -> "_Cuts | None":
        """Return evenly spaced boundaries from a sample, or None if no group needs splitting."""
        rank_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _place)"
        )
        boundaries_df = (
            sample_df.selectExpr(*keys, "_place", f"{rank_expr} AS _number")
            .filter(f"_number % {_SAMPLES_PER_SLICE} = 0")
            .orderBy(xxhash64("_place"))
            .limit(_MAX_SLICE_BOUNDARIES)
        )
        table = materialise(
            aggregate_by_key(
                boundaries_df, keys, _cuts="sort_array(collect_list(_place))"
            )
        )
        max_per_group = table.selectExpr("max(size(_cuts))").first()[0]
        return cls(table, keys, max_per_group) if max_per_group else None

    def slice(self, df: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index as ``_slice``, by binary search of its group's boundaries."""
        sliced_df = with_columns(
            null_safe_join(df, broadcast(self.table), self.keys, how), _slice="0"
        )
        for bit in reversed(range(self.most_per_group.bit_length())):
            boundary_reached = f"get(_cuts, _slice + {2**bit - 1}) <= _place"
            sliced_df = with_columns(
                sliced_df, _slice=f"_slice + if({boundary_reached}, {2**bit}, 0)"
            )
        return sliced_df.drop("_cuts")

    def every_slice(self) -> DataFrame:
        return self.table.selectExpr(
            *self.keys, "explode(sequence(0, size(_cuts))) AS _slice"
        )


def _accumulate_in_slices(
    df: DataFrame,
    boundaries: _Cuts,
    order: Sequence[str],
    aggregates: MergeableAggregates,
) -> DataFrame:
    slice_keys = [*boundaries.keys, "_slice"]
    values_df = df.dropna("all", subset=list(aggregates)).select(
        *boundaries.keys, "_place", *aggregates
    )
    inputs_df = union_all(
        [boundaries.slice(values_df, "inner"), boundaries.every_slice()]
    )
    carry_in_df = _accumulate(
        merge_totals(inputs_df, slice_keys, aggregates),
        boundaries.keys,
        ["_slice"],
        aggregates,
    )

    # Carry-in rows have a null _is_row, so they sort before the data rows of their slice.
    sliced_df = union_all(
        [with_columns(boundaries.slice(df, "left"), _is_row="true"), carry_in_df]
    )
    running_df = _accumulate(sliced_df, slice_keys, ["_is_row", *order], aggregates)
    return running_df.filter("_is_row").drop("_is_row", "_slice")
