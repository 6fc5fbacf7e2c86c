"""False-alert and hit probability models trained on historical outcomes."""

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.labels import label_to_rank, standardise
from smeltery.functions.times import timestamp_literal
from smeltery.model.vocabulary import THREAT_LEVELS
from smeltery.plans.gold.alerts import join_detections
from smeltery.plans.gold.engagements import build_enriched_engagements
from smeltery.plans.models import classifier
from smeltery.plans.models.classifier import DEFAULT_SPLIT, label_indicator_expr, share
from smeltery.runtime.scratch import materialise
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source

# Key in the warehouse's ``marks`` metadata for the folder of the latest saved false-alert model.
_FALSE_ALERT_MODEL = "model/false_alert"

_URGENCY_EXPR = f"{label_to_rank(standardise('threat_level'), THREAT_LEVELS)} / {len(THREAT_LEVELS)}"
_ALERT_FEATURES = (
    share("confidence", 0.75),
    label_indicator_expr("iff_status", "foe"),
    f"{label_indicator_expr('iff_status', 'friend')} + {label_indicator_expr('iff_status', 'neutral')}",
    share(_URGENCY_EXPR, 0.625),
)
_ENGAGEMENT_FEATURES = (
    share("hit_probability", 0.7),
    f"{label_indicator_expr('weather.type', 'fog')} * {share('weather.intensity', 0.5)}",
    label_indicator_expr("interference.effect", "jammed"),
    label_indicator_expr("terrain_type", "mountain"),
)


def false_alert_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train a false-alert classifier on closed alerts created before ``split`` and score later alerts.

    ``label`` is 1 for a dismissed alert, 0 for a resolved one, and null for an open one. The model
    is saved for :func:`score_alerts`.
    """
    alerts = materialise(_build_alert_features(Source(spark, source_dir)))
    training_df = alerts.filter(
        f"created_at < {timestamp_literal(split)} AND label IS NOT NULL"
    )
    model = classifier.fit(training_df, len(_ALERT_FEATURES))
    with Warehouse(spark, output_dir).transaction() as txn:
        model_path = (txn.root / "models").new_child("false_alert-")
        model.save(str(model_path))
        txn.marks[_FALSE_ALERT_MODEL] = model_path.name
    return _score_alerts_since(split, model, alerts)


def score_alerts(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    since: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Score alerts with the model that :func:`false_alert_model` last saved in ``model_dir``."""
    snapshot = Warehouse(spark, model_dir).snapshot()
    model_path = snapshot.root / "models" / snapshot.marks[_FALSE_ALERT_MODEL]
    model = GeneralizedLinearRegressionModel.load(str(model_path))
    return _score_alerts_since(
        since, model, _build_alert_features(Source(spark, source_dir))
    )


def _build_alert_features(source: Source) -> DataFrame:
    alerts = source.current["alerts"].drop("msg")
    enriched = join_detections(alerts, source.landed, "confidence", "iff_status")
    label_expr = (
        "CASE status WHEN 'dismissed' THEN 1 WHEN 'resolved' THEN 0 END AS label"
    )
    return classifier.with_features(
        enriched, _ALERT_FEATURES, "id", "created_at", label_expr
    )


def _score_alerts_since(
    since: datetime, model: GeneralizedLinearRegressionModel, alerts: DataFrame
) -> DataFrame:
    return classifier.predict(
        model, alerts.filter(f"created_at >= {timestamp_literal(since)}")
    ).selectExpr("id AS alert_id", "label", "probability AS false_probability")


def engagement_hit_model(
    spark: SparkSession, source_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Compare formula-based hit probabilities with a model trained on outcomes before ``split``.

    Both use weapon, terrain, weather and interference inputs; neither uses the outcome
    of the engagement being scored.
    """
    enriched = build_enriched_engagements(Source(spark, source_dir).landed)
    passthrough_columns = (
        "engagement_id",
        "event_time",
        "hit",
        "int(hit) AS label",
        "adjusted_hit_probability",
    )
    engagements = materialise(
        classifier.with_features(enriched, _ENGAGEMENT_FEATURES, *passthrough_columns)
    )
    training_df = engagements.filter(
        f"event_time < {timestamp_literal(split)} AND label IS NOT NULL"
    )
    model = classifier.fit(training_df, len(_ENGAGEMENT_FEATURES))
    holdout_df = engagements.filter(f"event_time >= {timestamp_literal(split)}")
    return classifier.predict(model, holdout_df).selectExpr(
        "engagement_id",
        "hit",
        "adjusted_hit_probability AS formula_probability",
        "probability AS learned_probability",
    )
