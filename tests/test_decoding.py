"""Tests for CDC record validation and field decoding. All records are synthetic."""

from datetime import datetime
from decimal import Decimal
from smeltery.sources.folder import Source
from smeltery.sources.streams import StreamOptions
from tests import made_up
from tests.comparing import to_arrow_table

VALID_RECORD = '{"op":"c","ts_ms":1,"after":{"id":"a"}}'

EXPECTED_REJECTION_REASONS = {
    VALID_RECORD: None,
    f' \n{{"schema":null,"payload":{VALID_RECORD}}} ': None,
    '{"payload":"text","op":"d","ts_ms":-1,"before":{"id":7}}': None,
    VALID_RECORD.replace("1", str(2**63 - 1)): None,
    VALID_RECORD[:-1] + ',"source":{"db":1,"db":2}}': None,
    '{"op":"x",' + VALID_RECORD[1:]: None,
    '{"op":"x",' + VALID_RECORD[1:] + "}": "bad_json",
    VALID_RECORD.replace('"a"', '"a","x":NaN'): "bad_json",
    None: "null_value",
    **dict.fromkeys(
        [
            "",
            "null",
            "7",
            f"[{VALID_RECORD}]",
            VALID_RECORD[:-1],
            VALID_RECORD + VALID_RECORD,
        ],
        "bad_json",
    ),
    **dict.fromkeys(
        [f"{VALID_RECORD},true", f"{VALID_RECORD}]", VALID_RECORD.replace('"', "'")],
        "bad_json",
    ),
    **dict.fromkeys(
        [
            "{}",
            VALID_RECORD.replace('"c"', '"C"'),
            VALID_RECORD[:-1] + ',"payload":{}}',
        ],
        "bad_op",
    ),
    **{
        VALID_RECORD.replace("1", ts): "bad_ts"
        for ts in ('"1"', "1.0", "1e3", "null", str(2**63))
    },
    **{
        VALID_RECORD.replace('{"id":"a"}', image): "missing_id"
        for image in ("{}", '{"id":null}', '"a"')
    },
    VALID_RECORD.replace('"c"', '"d"'): "missing_id",
}


def decode(spark, source_dir, table, column, json_literals):
    payloads = [
        VALID_RECORD.replace('"a"', f'"a","{column}":{text}') for text in json_literals
    ]
    records = [made_up.record(table, *entry) for entry in enumerate(payloads)]
    changes_df = Source(
        spark, made_up.write_source(source_dir, records=records)
    ).changes[table]
    return dict(
        zip(
            json_literals,
            to_arrow_table(changes_df.orderBy("record_offset"))[column].to_pylist(),
        )
    )


def test_invalid_records_report_first_rejection_reason(spark, tmp_path):
    records = [
        made_up.record("units", *entry)
        for entry in enumerate(EXPECTED_REJECTION_REASONS)
    ]
    records.append(made_up.record("Units", len(records), None))
    parsed_df = Source(spark, made_up.write_source(tmp_path, records=records)).parsed
    reasons = [
        row.reason
        for row in parsed_df.orderBy("record_offset").select("reason").collect()
    ]
    assert dict(zip(EXPECTED_REJECTION_REASONS, reasons)) == EXPECTED_REJECTION_REASONS
    assert reasons[-1] == "unknown_topic"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_decimals_are_parsed_exactly_and_rounded_half_up(spark, tmp_path):
    expected = {
        '"1.00005"': Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "123456789012345.67895": Decimal("123456789012345.6790"),
        '"1.5e2"': Decimal(150),
        **dict.fromkeys(["1E-9", '"7e-1000000000"', '"0.0e99999"'], Decimal(0)),
        '1,"range_km":2': Decimal(2),
        '"1e99999"': None,
        **dict.fromkeys(
            ["999999999999999.99995", "1e400", '"NaN"', '"1,5"', '""', "true", "[1]"]
        ),
    }
    assert decode(spark, tmp_path, "sensors", "range_km", expected) == expected


def test_timestamps_require_timezone_and_at_most_microsecond_precision(spark, tmp_path):
    expected = {
        '"2025-01-02T03:04:05Z"': datetime(2025, 1, 2, 3, 4, 5),
        '"2025-01-02T03:04:05.12Z"': datetime(2025, 1, 2, 3, 4, 5, 120_000),
        '"1969-12-31T23:59:59.999999Z"': datetime(1969, 12, 31, 23, 59, 59, 999_999),
        **dict.fromkeys(
            ['"2025-01-02T03:04:05"', '"2025-01-02T03:04:05.1234567Z"', "1735787045"]
        ),
        **dict.fromkeys(
            ['"2025-02-30T00:00:00Z"', '"2025-01-02T24:00:00Z"', '"2025-01-02"']
        ),
    }
    assert decode(spark, tmp_path, "commands", "event_time", expected) == expected


def test_booleans_may_be_quoted(spark, tmp_path):
    expected = {
        "true": True,
        '"false"': False,
        **dict.fromkeys(['"yes"', '"TRUE"', "1", "null"]),
    }
    assert decode(spark, tmp_path, "engagement_events", "hit", expected) == expected


def test_string_columns_serialize_non_string_values_as_json(spark, tmp_path):
    expected = {
        '" \\u00fc "': " ü ",
        "12": "12",
        '["a", true]': '["a",true]',
        "null": None,
    }
    assert decode(spark, tmp_path, "roe_updates", "rules", expected) == expected


def test_kafka_options_use_earliest_offsets_and_limit_batch_size():
    options = StreamOptions(kafka_servers="broker:9092", max_records=100)
    assert options.kafka_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "subscribe": "a,b",
    }
