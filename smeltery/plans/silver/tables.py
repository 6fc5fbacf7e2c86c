"""Jobs that each build one Silver table, write it with its quarantine table, and return it.

A rerun overwrites both. Validation rules are defined in :mod:`smeltery.plans.silver.rules`.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.model.tables import TABLES
from smeltery.operators.frames import union_all
from smeltery.plans.silver import build
from smeltery.plans.silver.validation import FAILURES
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source


def quarantine_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of every table and return one row per validation failure."""
    with Warehouse(spark, output_dir).transaction() as txn:
        build.validate_tables(
            txn, build.load_bronze_tables(Source(spark, source_dir)), TABLES
        )
    return union_all(
        txn.read(build.build_quarantine_layout(table).name).selectExpr(
            f"'{name}' AS table_name", "id", f"inline({FAILURES})"
        )
        for name, table in TABLES.items()
    )


def _store(
    name: str, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    with Warehouse(spark, output_dir).transaction() as txn:
        build.write_silver(txn, Source(spark, source_dir), [name])
    return txn.read(build.build_silver_layout(TABLES[name]).name)


def silver_regions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver regions, validating centre coordinates, area and infrastructure level."""
    return _store("regions", spark, source_dir, output_dir)


def silver_targets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver targets, validating labels and keeping the first ingested row per designator."""
    return _store("targets", spark, source_dir, output_dir)


def silver_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build current Silver users, validating roles and keeping the first ingested per username."""
    return _store("users", spark, source_dir, output_dir)


def silver_units(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver units, validating domain, status and type and normalising callsign spacing."""
    return _store("units", spark, source_dir, output_dir)


def silver_weapons(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver weapons, validating the unit reference, range, speed and hit probability."""
    return _store("weapons", spark, source_dir, output_dir)


def silver_sensors(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver sensors, validating the unit reference, type, status and range."""
    return _store("sensors", spark, source_dir, output_dir)


def silver_roe_updates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build current Silver rule sets, parsing rules into an array and validating the names."""
    return _store("roe_updates", spark, source_dir, output_dir)


def silver_detections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver detections with normalised headings.

    Validates readings, labels, and the sensor, target and region references.
    """
    return _store("detections", spark, source_dir, output_dir)


def silver_weather_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver weather events, validating the region reference, type and readings."""
    return _store("weather_events", spark, source_dir, output_dir)


def silver_unit_status_updates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver status updates, validating the unit, region, position, health and range."""
    return _store("unit_status_updates", spark, source_dir, output_dir)


def silver_supply_status(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver supply reports, validating the unit, region and supply level (0 to 100)."""
    return _store("supply_status", spark, source_dir, output_dir)


def silver_cyber_ew_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver interference events, validating labels and the unit and sensor references."""
    return _store("cyber_ew_events", spark, source_dir, output_dir)


def silver_engagement_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver engagements, validating the attacker, target, weapon and result."""
    return _store("engagement_events", spark, source_dir, output_dir)


def silver_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build current Silver alerts, validating the detection reference and labels.

    Null messages are replaced with an empty string.
    """
    return _store("alerts", spark, source_dir, output_dir)


def silver_commands(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build current Silver commands, requiring a valid alert and unit, and a valid issuer if set."""
    return _store("commands", spark, source_dir, output_dir)
