"""Forecast a unit's next supply level.

Supply is consumed steadily and refilled when it runs low. The model estimates the average hourly
consumption and projects the previous level forward. It then bins the projections into bands and
estimates a residual correction per band, which captures the refills. Both steps use exact
sums, so the model does not depend on how the data is partitioned.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from smeltery.functions.decimals import exact_sum
from smeltery.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.latest import EVENT_ORDER, deduplicate_by_id
from smeltery.operators.temporal import asof_join
from smeltery.plans.models.classifier import DEFAULT_SPLIT
from smeltery.runtime.scratch import materialise
from smeltery.sources.folder import Source

FULL_SUPPLY_LEVEL = 100

# An increase above this threshold is a refill; a smaller one is reporting noise.
REFILL_INCREASE_THRESHOLD = 10

BAND_WIDTH = 5

# Pseudo-count of zero-residual reports that shrinks each band's correction towards zero.
_PRIOR_REPORTS = 0.5


def supply_forecast(
    spark: SparkSession, source_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast the level of each supply report since ``split`` from the unit's previous report.

    The model is trained on the reports before ``split``.
    """
    report_pairs = materialise(_get_consecutive_reports(Source(spark, source_dir)))
    is_training = f"event_time < {timestamp_literal(split)}"
    raw_projection = f"previous_level - double({_estimate_hourly_consumption(report_pairs.filter(is_training))}) * hours"
    projected = (
        f"least(greatest({raw_projection}, -{FULL_SUPPLY_LEVEL}), {FULL_SUPPLY_LEVEL})"
    )
    banded = with_columns(
        report_pairs, projected=projected, band=f"floor({projected} / {BAND_WIDTH})"
    )
    corrections = aggregate_by_key(
        banded.filter(is_training),
        ["band"],
        correction=f"{exact_sum('supply_level - projected')} / (count(*) + {_PRIOR_REPORTS})",
    )
    # Safe to broadcast: projections are clamped, so there are only a few dozen bands.
    corrected = banded.filter(f"NOT {is_training}").join(
        broadcast(corrections), "band", "left"
    )
    return corrected.selectExpr(
        "id AS supply_id",
        "unit_id",
        "event_time",
        "supply_level",
        "previous_level",
        f"least(greatest(projected + coalesce(correction, 0), 0), {FULL_SUPPLY_LEVEL}) AS forecast_level",
    )


def _get_consecutive_reports(source: Source) -> DataFrame:
    """Pair valid reports with the unit's last strictly earlier one, adding its level and elapsed hours."""
    raw_reports = source.landed.with_copies("supply_status")
    valid_reports = (
        raw_reports.select("unit_id", *EVENT_ORDER, "supply_level")
        .dropna()
        .filter(f"supply_level >= 0 AND supply_level <= {FULL_SUPPLY_LEVEL}")
    )
    asof_time = "timestamp_micros(unix_micros(event_time) - 1)"
    report_pairs = asof_join(
        deduplicate_by_id(valid_reports),
        ["unit_id"],
        time=asof_time,
        previous=valid_reports,
    )
    return report_pairs.filter("previous IS NOT NULL").selectExpr(
        *valid_reports.columns,
        "previous.supply_level AS previous_level",
        f"{seconds_between('previous.event_time', 'event_time')} / {SECONDS_PER_HOUR} AS hours",
    )


def _estimate_hourly_consumption(report_pairs: DataFrame) -> float:
    consumption = with_columns(
        report_pairs, used="previous_level - supply_level"
    ).filter(f"used >= -{REFILL_INCREASE_THRESHOLD}")
    rate = consumption.selectExpr(
        f"try_divide({exact_sum('used')}, {exact_sum('hours')})"
    ).first()[0]
    return float(rate or 0)
