"""Track correlation: find the target ids that refer to the same object.

Two detections *match* if they are close in time and space. Two target ids are *linked* if at least
two pairs of their detections match, and a *track* is a connected component of linked ids.

Comparing all pairs of detections in a dense area would be quadratic. Three exact optimisations
avoid that:

- A *colocation cell* (``spot``) is small enough that all detections in it match. A target detected
  twice in one is linked to all other targets there. Targets that share their two densest colocation
  cells are also linked. The resulting *groups* need no internal comparisons.
- Each target reserves one *spare* detection, from its densest colocation cell. At most one of a
  link's pairs can be spare-to-spare, so the search can skip those pairs.
- A detection is compared with a group's points only if their bounding box in a cell is in range.

Detections with no other target nearby are filtered out first.

Dense cells are searched on a finer grid and salted to reduce skew. Preliminary rounds compare their
targets only within progressively larger hash buckets and merge the linked ones, so most targets in
a dense cell are already in one group before the full search.
"""

import math
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.geo import to_cartesian_km, haversine_km, is_valid_coordinate
from smeltery.functions.times import MICROS_PER_SECOND
from smeltery.operators.components import connected_components, with_root
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.grid import Axis, assign_grid_cell, explode_neighbour_cells
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import first_rows
from smeltery.operators.sieve import split_by_bloom_filter
from smeltery.runtime.scratch import materialise, materialise_for_reuse, scratch_space
from smeltery.sources.folder import Source

MAX_DISTANCE_KM = 1.0
MAX_TIME_GAP_MICROS = 60 * MICROS_PER_SECOND

# Allows for rounding error in the grids; the final proximity check is exact.
_SAFETY_FACTOR = 1.001

_COLOCATION_GRID = [
    *(Axis(name, MAX_DISTANCE_KM / math.sqrt(3) / _SAFETY_FACTOR) for name in "xyz"),
    Axis("micros", MAX_TIME_GAP_MICROS / _SAFETY_FACTOR),
]
_SEARCH_GRID = [
    *(
        Axis(name, 8 * MAX_DISTANCE_KM, MAX_DISTANCE_KM * _SAFETY_FACTOR)
        for name in "xyz"
    ),
    Axis("micros", 4 * MAX_TIME_GAP_MICROS, MAX_TIME_GAP_MICROS * _SAFETY_FACTOR),
]
_FINE_GRID = [Axis(name, 2 * radius, radius) for name, _, radius in _SEARCH_GRID]

# A cell with more points than this is dense, and is salted into buckets of about this size.
_CROWD = 512

_FIX_STRUCT = "struct(micros, lat, lon)"


def get_usable_detections(source: Source) -> DataFrame:
    """Return detections with a target, an event time and valid coordinates, keeping duplicates."""
    is_usable = f"target_id IS NOT NULL AND event_time IS NOT NULL AND {is_valid_coordinate('lat', 'lon')}"
    return source.landed.with_copies("detections").filter(is_usable)


def track_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the target ids that are repeatedly detected at the same place and time into tracks."""
    with scratch_space(spark, dense=True) as persist_result:
        points = _aggregate_detection_points(
            get_usable_detections(Source(spark, source_dir))
        )
        targets = points.select("target_id").distinct()
        members = persist_result(
            with_root(targets, _build_tracks(points), "target_id", "track_id")
        )
    track_sizes = aggregate_by_key(members, ["track_id"], track_size="count(*)")
    return lookup_join(members, track_sizes, "track_id", "track_id")


def correlate_targets(detections: DataFrame) -> DataFrame:
    """Return the tracks among usable detections, in the format of :func:`connected_components`."""
    with scratch_space(detections.sparkSession, dense=True) as persist_result:
        return persist_result(_build_tracks(_aggregate_detection_points(detections)))


def _aggregate_detection_points(detections: DataFrame) -> DataFrame:
    """Count distinct detections per target, time and position as ``sightings``."""
    point_keys = ["target_id", "micros", "lat", "lon"]
    coordinate_exprs = {
        "micros": "unix_micros(event_time)",
        "lat": "double(lat)",
        "lon": "double(lon)",
    }
    # One shuffle serves both stages of the distinct count, and clusters points by target for later.
    fixes = (
        with_columns(detections, **coordinate_exprs)
        .select("id", *point_keys)
        .repartitionByRange(*point_keys)
    )
    points = aggregate_by_key(
        fixes, point_keys, sightings="count(DISTINCT id)"
    ).sortWithinPartitions(*point_keys)
    return with_columns(materialise(points), **to_cartesian_km("lat", "lon"))


def _filter_candidate_points(points: DataFrame) -> DataFrame:
    """Keep points whose cell is in range of another target, plus Bloom filter false positives.

    No other points can match.
    """
    target_cells = (
        explode_neighbour_cells(points, _SEARCH_GRID)
        .select("cell", "target_id")
        .distinct()
    )
    shared_cells = aggregate_by_key(target_cells, ["cell"], targets="count(*)").filter(
        "targets > 1"
    )
    candidates, _ = split_by_bloom_filter(
        assign_grid_cell(points, _SEARCH_GRID), ["cell"], shared_cells, ["cell"]
    )
    return materialise(candidates.drop("cell"))


def _build_tracks(points: DataFrame) -> DataFrame:
    points = _filter_candidate_points(points)
    colocated = materialise(_find_colocated_targets(points))
    groups = connected_components(
        colocated.select("target_id", "hub").union(_link_colocated_targets(colocated))
    )
    spares = aggregate_by_key(
        colocated.filter("sightings = 1"),
        ["target_id"],
        spare="max_by(fix, struct(crowd, fix))",
    )
    labelled = lookup_join(points, spares, "target_id", "target_id", "left")
    labelled = materialise_for_reuse(
        with_columns(labelled, fix=_FIX_STRUCT, is_spare=f"spare <=> {_FIX_STRUCT}")
    )
    cell_counts = aggregate_by_key(
        assign_grid_cell(points, _SEARCH_GRID), ["cell"], crowd="count(*)"
    )
    dense_cells = materialise(cell_counts.filter(f"crowd > {_CROWD}"))
    (num_salts,) = dense_cells.selectExpr(f"ceil(max(crowd) / {_CROWD})").first()

    if num_salts:
        dense_points = materialise(_join_on_cells(labelled, dense_cells, "left_semi"))
        for num_buckets in takewhile(
            lambda n: n > 1, (num_salts >> shift for shift in count(0, 2))
        ):
            regrouped = materialise(with_root(dense_points, groups, "target_id", "grp"))
            salted = with_columns(
                regrouped, salt=f"pmod(xxhash64(grp, {num_buckets}), {num_buckets})"
            )
            pairs = _pairs(
                explode_neighbour_cells(salted, _FINE_GRID),
                assign_grid_cell(salted, _FINE_GRID),
            )
            groups = connected_components(
                groups.union(materialise(_build_target_edges(pairs)))
            )

    grouped = materialise_for_reuse(
        with_columns(with_root(labelled, groups, "target_id", "grp"), salt="0L")
    )
    sparse_points = (
        _join_on_cells(grouped, dense_cells, "left_anti") if num_salts else grouped
    )
    pairs = _pairs(
        explode_neighbour_cells(grouped, _SEARCH_GRID),
        assign_grid_cell(sparse_points, _SEARCH_GRID),
    )
    if num_salts:
        pairs = pairs.unionByName(
            _pair_points_in_dense_cells(grouped, dense_cells, num_salts)
        )
    return connected_components(groups.union(materialise(_build_target_edges(pairs))))


def _join_on_cells(points: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    return assign_grid_cell(points, _SEARCH_GRID).join(cells, "cell", how).drop("cell")


def _pair_points_in_dense_cells(
    points: DataFrame, dense_cells: DataFrame, num_salts: int
) -> DataFrame:
    """Match points in dense cells, salting by group and replicating nearby points to each salt."""
    dense_points = _join_on_cells(points, dense_cells, "left_semi")
    salted = with_columns(dense_points, salt=f"pmod(xxhash64(grp), {num_salts})")
    indexed_points = assign_grid_cell(salted, _FINE_GRID)
    nearby_points = explode_neighbour_cells(points, _SEARCH_GRID).join(
        dense_cells, "cell", "left_semi"
    )
    probe_points = explode_neighbour_cells(
        nearby_points.drop("cell", "salt").distinct(), _FINE_GRID
    )
    replicated = lookup_join(
        probe_points, indexed_points.select("cell", "salt").distinct(), "cell", "cell"
    )
    return _pairs(replicated, indexed_points)


def _find_colocated_targets(points: DataFrame) -> DataFrame:
    """Return one row per target and colocation cell that it shares with another target.

    ``crowd`` is the cell's target count. ``hub`` is the lowest target id detected there more than
    once, if any.
    """
    cell_expr = f"concat_ws(',', {', '.join(axis.step() for axis in _COLOCATION_GRID)})"
    target_cells = aggregate_by_key(
        with_columns(points, spot=cell_expr),
        ["spot", "target_id"],
        sightings="sum(sightings)",
        fix="struct(max(micros) AS micros, max(lat) AS lat, max(lon) AS lon)",
    )
    cell_stats = aggregate_by_key(
        target_cells,
        ["spot"],
        crowd="count(*)",
        hub="min(target_id) FILTER (WHERE sightings > 1)",
    )
    return lookup_join(target_cells, cell_stats.filter("crowd > 1"), "spot", "spot")


def _link_colocated_targets(colocated: DataFrame) -> DataFrame:
    """Link each target to the lowest target id with the same two densest colocation cells."""
    densest_cells = first_rows(
        colocated, ["target_id"], ["crowd DESC", "spot"], 2, "place"
    )
    cell_pair_expr = "if(count(*) = 2, min(spot) || ';' || max(spot), NULL)"
    cell_pairs = aggregate_by_key(densest_cells, ["target_id"], route=cell_pair_expr)
    representatives = aggregate_by_key(cell_pairs, ["route"], leader="min(target_id)")
    return lookup_join(cell_pairs, representatives, "route", "route").select(
        "target_id", "leader"
    )


def _proximity_condition(fix: str, other: str) -> str:
    distance_km = haversine_km(
        f"{fix}.lat", f"{fix}.lon", f"{other}.lat", f"{other}.lon"
    )
    return f"(abs({fix}.micros - {other}.micros) <= {MAX_TIME_GAP_MICROS} AND {distance_km} <= {MAX_DISTANCE_KM})"


def _pairs(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Return matching pairs of points from different groups, joined on ``cell`` and ``salt``."""
    join_keys = ["cell", "salt"]
    block_keys = ["cell", "salt", "other_grp", "other_is_spare"]
    other_points = residents.selectExpr(
        *join_keys,
        *(f"{name} AS other_{name}" for name in residents.drop(*join_keys).columns),
    )
    bounds = {
        f"{agg}_{axis.column}": f"{agg}(other_{axis.column})"
        for axis in _SEARCH_GRID
        for agg in ("min", "max")
    }
    is_near_bbox = " AND ".join(
        f"{name} >= min_{name} - {radius}D AND {name} <= max_{name} + {radius}D"
        for name, _, radius in _SEARCH_GRID
    )
    return (
        visitors.filter("NOT is_spare")
        .join(aggregate_by_key(other_points, block_keys, **bounds), join_keys)
        .filter(
            f"{is_near_bbox} AND if(other_is_spare, grp <> other_grp, grp < other_grp)"
        )
        .join(other_points, block_keys)
        .filter(_proximity_condition("fix", "other_fix"))
    )


def _build_target_edges(pairs: DataFrame) -> DataFrame:
    """Aggregate matching point pairs into edges between linked targets."""
    target_columns = "target_id, other_target_id"
    edges = aggregate_by_key(
        with_columns(
            pairs, one=f"least({target_columns})", other=f"greatest({target_columns})"
        ),
        ["one", "other"],
        found="sum(sightings * other_sightings)",
        spares_coincide=f"any({_proximity_condition('spare', 'other_spare')})",
    )
    return edges.filter("found > 1 OR spares_coincide").select("one", "other")
