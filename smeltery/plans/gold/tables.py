"""Jobs that build and write one Gold table from Bronze. A rerun overwrites the table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.changelog import compute_delta, to_upsert_records
from smeltery.operators.frames import apply_optional_filters
from smeltery.operators.joins import semi_join
from smeltery.plans.gold.alerts import ALERTS
from smeltery.plans.gold.engagements import ENGAGEMENTS
from smeltery.plans.gold.logistics import LOGISTICS
from smeltery.plans.gold.strength import STRENGTH
from smeltery.plans.gold.threats import THREATS
from smeltery.plans.gold.view import View
from smeltery.sinks.indexes import get_layer_tables
from smeltery.sinks.layout import Layout, region_bucket
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source
from smeltery.sources.tables import Tables

GOLD_VIEWS = {
    view.name: view for view in (STRENGTH, THREATS, ALERTS, LOGISTICS, ENGAGEMENTS)
}

# The distinct key columns across all Gold tables.
KEY_COLUMNS = tuple(
    dict.fromkeys(name for view in GOLD_VIEWS.values() for name in view.layout.key)
)


class GoldTables:
    """Gold tables by name, read from a snapshot of ``gold_dir`` or else computed from the source.

    If ``region_name`` is set, rows are filtered to matching regions and other partitions are pruned.
    """

    def __init__(
        self,
        source: Source,
        gold_dir: str | None = None,
        region_name: str | None = None,
    ):
        self._source = source
        self._stored = (
            Warehouse(source.spark, gold_dir).snapshot() if gold_dir else None
        )
        self._region_name = region_name

    def __getitem__(self, name: str) -> DataFrame:
        view, snapshot = GOLD_VIEWS[name], self._stored
        if self._region_name is None:
            return (
                snapshot.read(view.layout.name)
                if snapshot
                else view.build(self._source.baseline)
            )
        regions = self.regions(name)
        if not snapshot:
            df = view.build(self._source.baseline)
            return semi_join(df, regions, "region_id", "region_id")
        region_keys = regions.selectExpr(
            "region_id", f"{region_bucket('region_id')} AS region_bucket"
        )
        df = snapshot.read(view.layout.name, folder_columns=True)
        filtered = df.join(region_keys, region_keys.columns, "left_semi").select(
            *df.columns
        )
        return filtered.drop(*view.layout.folder_columns)

    def inputs(self, name: str) -> Tables:
        """Return the source tables at the version a Gold table reflects, for name and label lookups.

        For a live or refreshed table they come from the same commit as its rows.
        """
        layer = self._stored and GOLD_VIEWS[name].input_layer(self._stored)
        return get_layer_tables(self._stored, layer) if layer else self._source.baseline

    def regions(self, name: str) -> DataFrame:
        """Return ``region_id`` and ``region_name`` of the selected regions in a Gold table's inputs."""
        regions = self.inputs(name)["regions"].selectExpr(
            "id AS region_id", "region_name"
        )
        return apply_optional_filters(regions, region_name=self._region_name)


def _store(
    view: View, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    with Warehouse(spark, output_dir).transaction() as txn:
        view.rebuild(txn, Source(spark, source_dir).baseline)
    return txn.read(view.layout.name)


def gold_effective_unit_strength(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute range, hit probability and strength per unit, region and weapon in local conditions."""
    return _store(STRENGTH, spark, source_dir, output_dir)


def gold_threat_assessment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute threat level, distance and response time per target and region."""
    return _store(THREATS, spark, source_dir, output_dir)


def gold_alerts_with_commands(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich high and critical alerts with their region and their latest command, if authorised."""
    return _store(ALERTS, spark, source_dir, output_dir)


def gold_logistics_readiness(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute projected supply and resupply feasibility per unit and region."""
    return _store(LOGISTICS, spark, source_dir, output_dir)


def gold_engagement_analysis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each engagement using the attacker's weather, jamming and terrain at the event time."""
    return _store(ENGAGEMENTS, spark, source_dir, output_dir)


def gold_upsert_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str = LOGISTICS.name,
) -> DataFrame:
    """Publish a Gold table's delta from the pending changes as keyed JSON upserts and deletes."""
    view = GOLD_VIEWS[table]
    source = Source(spark, source_dir)
    key = view.layout.key
    log_layout = Layout(f"pending_upserts/{table}")
    with Warehouse(spark, output_dir).transaction() as txn:
        delta = compute_delta(
            view.build(source.baseline), view.build(source.current), key
        )
        txn.replace(log_layout, to_upsert_records(delta, key))
    return txn.read(log_layout.name)
