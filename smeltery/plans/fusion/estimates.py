"""Estimate a smoothed position history per tracked object from multi-sensor detections.

A track's detections within one short time step are averaged into a position *fix*. Fixes from
neighbouring steps are then extrapolated along their reported course to that fix's time, and all
are averaged again. Every average uses inverse-variance weighting. Unlike a sequential filter, this
needs only aggregations, so a long track does not cause a straggler task.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.geo import to_cartesian_km, to_lat_lon, heading_vector
from smeltery.functions.labels import standardise
from smeltery.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from smeltery.operators.components import with_root
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import first_by_key
from smeltery.plans.fusion.tracks import correlate_targets, get_usable_detections
from smeltery.sources.folder import Source

# A fix contributes to the estimates of this many steps before and after its own.
NEIGHBOUR_STEPS = 6

# The position error of a full-confidence detection by an active sensor, and the error multiplier
# for any other sensor status.
BASE_ERROR_KM = 0.2
IMPAIRED_SENSOR_FACTOR = 1.2

# Extrapolation error is a fraction of the distance, plus the deviation from a turn of this radius.
COURSE_ERROR_RATIO = 0.15
TURN_RADIUS_KM = 5

# A prediction more than this many standard errors from a fix is rejected as an outlier.
GATING_THRESHOLD_SIGMAS = 3.5

# Defaults for when a detection's own value is missing or out of range.
FALLBACK_CONFIDENCE = 0.3
FALLBACK_SPEED_KMH = 1000

# Tracks are smoothed in blocks of this many steps, padded by NEIGHBOUR_STEPS on each side.
_STEPS_PER_BLOCK = 1000

_ERROR_KM = f"""
    {BASE_ERROR_KM} * if({standardise("sensor_status")} = 'active', 1, {IMPAIRED_SENSOR_FACTOR})
    / sqrt(if(confidence > 0 AND confidence <= 1, confidence, {FALLBACK_CONFIDENCE}))
"""
_KNOWN_SPEED_KMH = (
    "if(speed_kmh >= 0 AND heading_deg IS NOT NULL, double(speed_kmh), NULL)"
)


def fused_track_estimates(
    spark: SparkSession, source_dir: str, step_seconds: int = 10
) -> DataFrame:
    """Estimate each track's position in every time step in which it was detected.

    ``error_km`` is the estimate's standard error under the error model. The ``detections`` and
    ``sensors`` counts cover only that step. The designator comes from the track's lowest target id.
    """
    source = Source(spark, source_dir)
    detections = get_usable_detections(source)
    track_detections = with_root(
        detections, correlate_targets(detections), "target_id", "track_id"
    )
    sensors = source.landed["sensors"].selectExpr("id", "status AS sensor_status")
    fixes = _aggregate_position_fixes(
        lookup_join(track_detections, sensors, "sensor_id", how="left"), step_seconds
    )
    targets = source.landed["targets"].selectExpr("id", "target_id AS designator")
    return lookup_join(_smooth_fixes(fixes), targets, "track_id", how="left")


def _aggregate_position_fixes(detections: DataFrame, step_seconds: int) -> DataFrame:
    """Deduplicate, then average time, position and velocity into a ``fix`` per track and step."""
    step_micros = step_seconds * MICROS_PER_SECOND
    course = heading_vector("lat", "lon", "heading_deg")
    measurement_exprs = {
        **to_cartesian_km("lat", "lon"),
        **{
            f"{axis}_kmh": f"coalesce({_KNOWN_SPEED_KMH} * {course[axis]}, 0)"
            for axis in "xyz"
        },
        "speed_kmh": f"coalesce({_KNOWN_SPEED_KMH}, {FALLBACK_SPEED_KMH})",
    }
    with_step = with_columns(
        detections, step=f"floor(unix_seconds(event_time) / {step_seconds})"
    )
    # Duplicates share a track and step, so one shuffle serves both deduplication and aggregation.
    repartitioned = with_step.repartition("track_id", "step")
    weighted = with_columns(
        first_by_key(repartitioned, ["track_id", "step", "id"], ["id"]),
        into_step=f"pmod(unix_micros(event_time), {step_micros})",
        weight=f"pow({_ERROR_KM}, -2)",
    )
    mean_exprs = [
        f"{_weighted_mean_expr(expr)} AS {name}"
        for name, expr in measurement_exprs.items()
    ]
    micros_expr = (
        f"step * {step_micros} + bigint(round({_weighted_mean_expr('into_step')}))"
    )
    return aggregate_by_key(
        weighted,
        ["track_id", "step"],
        fix=f"struct({micros_expr} AS micros, 1 / sum(weight) AS variance, {', '.join(mean_exprs)})",
        detections="count(*)",
        sensors="count(DISTINCT sensor_id)",
    )


def _join_neighbouring_fixes(fixes: DataFrame) -> DataFrame:
    """Pair each fix with every fix ``other`` within ``NEIGHBOUR_STEPS``, including itself."""
    first_block, last_block = (
        f"floor((step {sign} {NEIGHBOUR_STEPS}) / {_STEPS_PER_BLOCK})" for sign in "-+"
    )
    neighbours_expr = (
        "collect_list(fix) OVER (PARTITION BY track_id, block ORDER BY step"
        f" RANGE BETWEEN {NEIGHBOUR_STEPS} PRECEDING AND {NEIGHBOUR_STEPS} FOLLOWING)"
    )
    return (
        fixes.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        .selectExpr("*", f"{neighbours_expr} AS nearby")
        .filter(f"block = floor(step / {_STEPS_PER_BLOCK})")
        .selectExpr("*", "fix.micros", "explode(nearby) AS other")
    )


def _smooth_fixes(fixes: DataFrame) -> DataFrame:
    elapsed_hours = (
        f"(fix.micros - other.micros) / {SECONDS_PER_HOUR * MICROS_PER_SECOND}"
    )
    distance_km = f"abs(other.speed_kmh * {elapsed_hours})"
    drift_km = f"{COURSE_ERROR_RATIO} * {distance_km} + pow({distance_km}, 2) / {2 * TURN_RADIUS_KM}"
    predictions = with_columns(
        _join_neighbouring_fixes(fixes),
        **{
            axis: f"other.{axis} + other.{axis}_kmh * {elapsed_hours}" for axis in "xyz"
        },
        weight=f"1 / (other.variance + pow({drift_km}, 2))",
    )
    squared_residual = " + ".join(f"pow({axis} - fix.{axis}, 2)" for axis in "xyz")
    fused = aggregate_by_key(
        predictions.filter(
            f"{squared_residual} <= {GATING_THRESHOLD_SIGMAS**2} * (1 / weight + fix.variance)"
        ),
        ["track_id", "block", "micros", "detections", "sensors"],
        **{axis: _weighted_mean_expr(axis) for axis in "xyz"},
        variance="1 / sum(weight)",
    )
    return fused.selectExpr(
        "track_id",
        "timestamp_micros(micros) AS estimate_time",
        *(
            f"round({degrees}, 8) AS {name}"
            for name, degrees in to_lat_lon(*"xyz").items()
        ),
        "round(sqrt(variance), 6) AS error_km",
        "detections",
        "sensors",
    )


def _weighted_mean_expr(value: str) -> str:
    return f"sum(weight * ({value})) / sum(weight)"
