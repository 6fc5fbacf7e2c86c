"""Grid indexing that turns a distance join into an equi-join on the ``cell`` column.

A cell ID packs up to four axes into one integer. IDs of very distant cells may collide, which
only adds candidate pairs for the caller's exact distance check.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

_BITS_PER_AXIS = 16


class Axis(NamedTuple):
    """A grid dimension: a numeric column, its cell size and the search radius (``reach``)."""

    column: str
    cell_size: float
    reach: float = 0.0

    def step(self, offset: float = 0.0) -> str:
        """Return SQL for a point's cell index along this axis, after adding ``offset``."""
        return f"floor(({self.column} + {offset}D) / {self.cell_size}D)"


def assign_grid_cell(points_df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Add the ID of the cell containing each point as ``cell``."""
    return points_df.selectExpr("*", _cell_id_expr(axis.step() for axis in axes))


def explode_neighbour_cells(points_df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Explode each point into one row per cell within its search radius.

    When joined to the output of :func:`assign_grid_cell`, each pair in range matches exactly once.
    """
    index_cols = [f"_{axis.column}_step" for axis in axes]
    for axis, index_col in zip(axes, index_cols):
        range_expr = f"sequence({axis.step(-axis.reach)}, {axis.step(axis.reach)})"
        points_df = points_df.selectExpr("*", f"explode({range_expr}) AS {index_col}")
    return points_df.selectExpr("*", _cell_id_expr(index_cols)).drop(*index_cols)


def _cell_id_expr(index_exprs: Iterable[str]) -> str:
    bit_fields = (
        f"shiftleft({index_expr} & {2**_BITS_PER_AXIS - 1}, {axis_index * _BITS_PER_AXIS})"
        for axis_index, index_expr in enumerate(index_exprs)
    )
    return f"{' | '.join(bit_fields)} AS cell"
