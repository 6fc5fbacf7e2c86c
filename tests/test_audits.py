"""Tests for audit jobs on small synthetic datasets with hand-computed expected results."""

import json

from smeltery.plans.bronze.integrity import source_freshness
from smeltery.plans.cdc.audits import cdc_delivery_audit
from smeltery.plans.cdc.continuity import cdc_continuity_gaps
from smeltery.plans.cdc.history import alert_status_history
from smeltery.plans.security.audits import (
    non_hostile_engagements,
    unauthorized_commands,
)
from smeltery.plans.serving.dashboards import sensor_interference_exposure
from smeltery.plans.silver.tables import quarantine_report
from tests.comparing import to_sorted_tuples
from tests.made_up import at, change, record, write_source


def epoch_millis_at(hours: float) -> int:
    return int(at(hours).timestamp() * 1000)


def test_table_is_stale_when_all_feeds_stop(spark, tmp_path):
    landed = {
        "weather_events": [{"id": "w", "ingest_timestamp": at()}],
        "detections": [{"id": "d", "ingest_timestamp": at(days=20)}],
    }
    source = write_source(tmp_path, landed)

    def get_freshness(**kwargs):
        feeds_df = source_freshness(spark, source, **kwargs)
        return to_sorted_tuples(
            feeds_df.selectExpr("table_name", "silent_sec / 86400", "is_stale")
        )

    assert get_freshness() == [("detections", 0, False), ("weather_events", 20, True)]
    assert get_freshness(as_of=at(days=22)) == [
        ("detections", 2, True),
        ("weather_events", 22, True),
    ]


def test_continuity_gaps_flag_missing_but_not_reordered_records(spark, tmp_path):
    events = [
        *(
            ("swapped", 1, None, "A"),
            ("swapped", 2, "B", "C"),
            ("swapped", 2, "A", "B"),
        ),
        ("swapped", 3, "C", "D"),
        *(("landed", 2, "B", "C"), ("landed", 2, "A", "B")),
        *(("lost", 1, None, "A"), ("lost", 2, "B", "B")),
        ("unborn", 1, "A", "B"),
    ]

    def to_envelope(row_id, ts_ms, old, new):
        images = {
            "before": old and {"id": row_id, "name": old},
            "after": {"id": row_id, "name": new},
        }
        return json.dumps({"op": "u" if old else "c", "ts_ms": ts_ms, **images})

    records = [
        record("units", offset, to_envelope(*event))
        for offset, event in enumerate(events)
    ]
    source = write_source(tmp_path, {"units": [{"id": "landed"}]}, records)
    gaps_df = cdc_continuity_gaps(spark, source)
    assert dict(gaps_df.select("id", "gap").collect()) == {
        "lost": "before_differs",
        "unborn": "never_created",
    }


def test_status_versions_close_on_change_or_delete_including_far_future(
    spark, tmp_path
):
    far_future_ms = 10**15
    events = [("c", 10, "active"), ("u", 30, "dismissed"), ("u", 30, "resolved")]
    events += [
        ("u", 20, "active"),
        ("d", 40, "resolved"),
        ("c", 50, "resolved"),
        ("u", far_future_ms, None),
    ]
    records = [
        change("alerts", offset, op, ts_ms, id="a", status=status)
        for offset, (op, ts_ms, status) in enumerate(events)
    ]
    history_df = alert_status_history(
        spark, write_source(tmp_path, records=records)
    ).selectExpr(
        "version",
        "status",
        "unix_millis(valid_from)",
        "unix_millis(valid_to)",
        "ended_by_delete",
    )
    assert to_sorted_tuples(history_df) == [
        (1, "active", 10, 30, False),
        (2, "resolved", 30, 40, True),
        (3, "resolved", 50, far_future_ms, False),
        (4, None, far_future_ms, None, False),
    ]


def test_delivery_audit_counts_redelivered_and_out_of_order_records(spark, tmp_path):
    events = [
        ("c", 100, "a"),
        ("u", 900, "a"),
        ("r", 50, "b"),
        ("c", 100, "a"),
        ("d", 900, "a"),
    ]
    records = [
        change("units", n, op, ts_ms, id=key)
        for n, (op, ts_ms, key) in enumerate(events)
    ]
    source = write_source(
        tmp_path, records=[record("units", 9, "not json"), *records[::-1]]
    )
    assert to_sorted_tuples(cdc_delivery_audit(spark, source)) == [
        ("units", 5, 2, 1, 1, 1, 1, 1, 850)
    ]


def test_unauthorized_commands_use_role_as_of_event_time(spark, tmp_path):
    role_changes = [
        ("c", 1, "analyst"),
        ("u", 3, "commander"),
        ("d", 5, None),
        ("c", 7, "operator"),
    ]
    users = [
        change("users", n, op, epoch_millis_at(n), id="u", role=role)
        for op, n, role in role_changes
    ]
    commands = [
        change(
            "commands", hour, "c", 0, id=f"at {hour}", user_id="u", event_time=at(hour)
        )
        for hour in (0, 2, 3, 6)
    ]
    null_time_command = change("commands", 9, "c", 0, id="timeless", user_id="u")
    result_df = unauthorized_commands(
        spark, write_source(tmp_path, {}, [*users, *commands, null_time_command])
    )
    assert to_sorted_tuples(
        result_df.select("command_id", "reason", "role_then", "role_now")
    ) == [
        ("at 0", "unknown_user", None, "operator"),
        ("at 2", "wrong_role", "analyst", "operator"),
        ("at 6", "deleted_user", None, "operator"),
        ("timeless", "unverifiable", None, "operator"),
    ]


def test_quarantine_reports_every_reason_and_cascades_to_child_rows(spark, tmp_path):
    shared_key = {"target_id": "T-1"}
    landed = {
        "units": [
            {"id": "good", "domain": " AIR "},
            *[{"id": "bad", "domain": "moon"}] * 2,
        ],
        "weapons": [
            {"id": "fine", "unit_id": "good", "hit_probability": 1},
            {"id": "orphan", "unit_id": "nobody"},
            {"id": "twice", "unit_id": "bad", "hit_probability": 1.0001},
        ],
        "targets": [
            shared_key | {"id": "invalid", "domain": "", "ingest_timestamp": at(0)},
            shared_key | {"id": "owner", "ingest_timestamp": at(1)},
            shared_key | {"id": "late", "ingest_timestamp": at(2)},
        ],
    }
    source = write_source(
        tmp_path, landed, [change("commands", 1, "c", 1, id="c", unit_id="good")]
    )
    assert to_sorted_tuples(quarantine_report(spark, source)) == [
        ("commands", "c", "alert_id", "missing"),
        ("targets", "invalid", "domain", "not_allowed"),
        ("targets", "late", "target_id", "duplicate"),
        ("units", "bad", "domain", "not_allowed"),
        ("weapons", "orphan", "unit_id", "parent_absent"),
        ("weapons", "twice", "hit_probability", "out_of_range"),
        ("weapons", "twice", "unit_id", "parent_rejected"),
    ]


def test_engagements_and_detections_use_point_in_time_state(spark, tmp_path):
    base_row = {"target_id": "t", "sensor_id": "s"}
    landed = {
        "detections": [
            base_row
            | {"id": f"d{hour}", "event_time": at(hour), "iff_status": iff_status}
            for hour, iff_status in ((1, "foe"), (3, " Friend"), (5, "foe"), (7, "foe"))
        ],
        "engagement_events": [
            {"id": f"e{hour}", "target_id": "t", "event_time": at(hour)}
            for hour in (0, 2, 3, 5)
        ],
        "cyber_ew_events": [
            {
                "id": "c",
                "target_sensor_id": "s",
                "effect": "jammed",
                "event_time": at(3),
            }
        ],
    }
    source = write_source(tmp_path, landed)
    non_hostile_df = non_hostile_engagements(spark, source).select(
        "engagement_id", "identified_as"
    )
    assert to_sorted_tuples(non_hostile_df) == [("e3", "friend")]
    exposure_df = sensor_interference_exposure(spark, source).select("effect", "share")
    assert to_sorted_tuples(exposure_df) == [("jammed", 0.75), (None, 0.25)]
