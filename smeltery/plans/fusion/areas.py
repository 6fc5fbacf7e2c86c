"""Spatial aggregation of detections: proximity to region centres and density hotspots."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.geo import to_cartesian_km, haversine_km, is_valid_coordinate
from smeltery.functions.times import utc_date
from smeltery.operators.components import connected_components, with_root
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.grid import Axis, assign_grid_cell, explode_neighbour_cells
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import deduplicate_by_id
from smeltery.runtime.scratch import materialise
from smeltery.sources.folder import Source

CELLS_PER_DEGREE = 20
_ROWS = 180 * CELLS_PER_DEGREE
_COLUMNS = 360 * CELLS_PER_DEGREE


def detections_near_regions(
    spark: SparkSession, source_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Count daily detections within a radius of each region centre, whatever their own region."""
    landed = Source(spark, source_dir).landed
    # Chord distance never exceeds great-circle distance, so the 3D grid join misses no matches.
    axes = [Axis(name, 2 * radius_km, radius_km) for name in "xyz"]
    centre_columns = ("lat_center", "lon_center")
    regions = with_columns(
        landed["regions"].filter(is_valid_coordinate(*centre_columns)),
        **to_cartesian_km(*centre_columns),
    )
    region_cells = explode_neighbour_cells(regions, axes).selectExpr(
        "cell", "id AS region_id", *centre_columns
    )
    is_usable = f"event_time IS NOT NULL AND {is_valid_coordinate('lat', 'lon')}"
    usable_detections = landed.with_copies("detections").filter(is_usable)
    detections = with_columns(
        deduplicate_by_id(usable_detections).withColumnRenamed("region_id", "filed_in"),
        day=utc_date("event_time"),
        **to_cartesian_km("lat", "lon"),
    )
    candidate_pairs = assign_grid_cell(detections, axes).join(region_cells, "cell")
    return aggregate_by_key(
        with_columns(
            candidate_pairs, km=haversine_km("lat", "lon", *centre_columns)
        ).filter(f"km <= {radius_km}"),
        ["region_id", "day"],
        detections="count(*)",
        filed_elsewhere="count_if(NOT filed_in <=> region_id)",
        targets="count(DISTINCT target_id)",
        nearest_km="min(km)",
    )


def detection_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each dense grid cell with its hotspot, a connected component of dense cells.

    A cell is dense if it has at least the mean count of all occupied cells. Cells are adjacent if
    they share an edge or a corner, including across the antimeridian. A hotspot is identified by
    its minimum cell id.
    """
    detections = Source(spark, source_dir).landed.with_copies("detections")
    cell_expr = _cell_id_expr(
        f"floor({CELLS_PER_DEGREE} * lat)", f"floor({CELLS_PER_DEGREE} * lon)"
    )
    detection_cells = detections.filter(is_valid_coordinate("lat", "lon")).selectExpr(
        "id", f"int({cell_expr}) AS cell"
    )
    occupied_cells = materialise(
        aggregate_by_key(detection_cells.distinct(), ["cell"], detections="count(*)")
    )
    num_cells, num_detections = occupied_cells.selectExpr(
        "count(*)", "coalesce(sum(detections), 0)"
    ).first()
    mean_rounded_up = (num_detections + num_cells - 1) // max(num_cells, 1)
    dense_cells = occupied_cells.filter(f"detections >= {mean_rounded_up}")

    # Check only the eastern and northern neighbours so that each adjacent pair is found once.
    neighbour_exprs = ", ".join(
        _cell_id_expr(
            f"{_cell_row_expr('cell')} + {north}",
            f"{_cell_column_expr('cell')} + {east}",
        )
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    neighbours = dense_cells.selectExpr(
        "cell AS origin", f"explode(array({neighbour_exprs})) AS cell"
    )
    edges = neighbours.join(dense_cells, "cell", "left_semi")
    members = with_root(dense_cells, connected_components(edges), "cell", "hotspot")
    totals = aggregate_by_key(
        members,
        ["hotspot"],
        hotspot_cells="count(*)",
        hotspot_detections="sum(detections)",
    )
    return lookup_join(members, totals, "hotspot", "hotspot").selectExpr(
        f"{_cell_row_expr('cell')} AS cell_y",
        f"{_cell_column_expr('cell')} AS cell_x",
        "detections",
        f"{_cell_row_expr('hotspot')} AS hotspot_y",
        f"{_cell_column_expr('hotspot')} AS hotspot_x",
        "hotspot_cells",
        "hotspot_detections",
    )


def _cell_id_expr(row: str, column: str) -> str:
    """Return SQL for a row-major cell id, starting from the south-west. Columns wrap around."""
    return f"({row} + {_ROWS // 2}) * {_COLUMNS} + pmod({column} + {_COLUMNS // 2}, {_COLUMNS})"


def _cell_row_expr(cell: str) -> str:
    return f"int({cell} div {_COLUMNS} - {_ROWS // 2})"


def _cell_column_expr(cell: str) -> str:
    return f"int({cell} % {_COLUMNS} - {_COLUMNS // 2})"
