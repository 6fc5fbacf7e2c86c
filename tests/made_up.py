"""Build source folders for tests. All rows and records, including malformed ones, are synthetic."""

import itertools
import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.model import vocabulary
from smeltery.model.tables import COORDINATE, FLAG, MEASURE, TABLES, TEXT, TIME

START_TIME = datetime(2025, 2, 14, 6, tzinfo=UTC)

_ARROW_TYPES = {
    TEXT: pa.string(),
    MEASURE: pa.decimal128(19, 4),
    COORDINATE: pa.decimal128(19, 8),
    TIME: pa.timestamp("us", "UTC"),
    FLAG: pa.bool_(),
}
_CHANGE_RECORD_SCHEMA = pa.schema(
    [("record_offset", pa.int64())]
    + [(name, pa.string()) for name in ("topic", "record_key", "record_value")]
)


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + timedelta(hours=hours, **more)


def write_source(
    folder: Path,
    bronze_rows: Mapping[str, list[dict]] | None = None,
    records: Iterable[dict] = (),
) -> str:
    """Write a source folder. Omitted tables are empty and omitted columns are null."""
    for table_name, table in TABLES.items():
        if table.has_file:
            append_bronze_rows(
                folder, table_name, (bronze_rows or {}).get(table_name, [])
            )
    append_change_records(folder, records)
    return str(folder)


def append_bronze_rows(
    folder: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append rows to a Bronze table as a new Parquet part file."""
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    decimal_columns = {
        column for column, dtype in columns.items() if dtype in (MEASURE, COORDINATE)
    }
    typed_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in decimal_columns
            if row.get(column) is not None
        }
        for row in rows
    ]
    _write_part_file(
        Path(folder) / f"{table_name}.parquet", pa.Table.from_pylist(typed_rows, schema)
    )


def append_change_records(folder: Path | str, records: Iterable[dict]) -> None:
    """Append CDC records as a new Parquet part file."""
    _write_part_file(
        Path(folder) / "cdc_records.parquet",
        pa.Table.from_pylist(list(records), _CHANGE_RECORD_SCHEMA),
    )


def _write_part_file(folder: Path, table: pa.Table) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / ".arriving"
    pq.write_table(table, temp_path)
    temp_path.rename(folder / f"part-{len(list(folder.iterdir())):03d}.parquet")


def record(table: str, offset: int, value: str | None, key: str | None = None) -> dict:
    return {
        "record_offset": offset,
        "topic": f"ops.raw.{table}",
        "record_key": key,
        "record_value": value,
    }


def change(table: str, offset: int, op: str, ts_ms: int, **row) -> dict:
    """Build a well-formed CDC record."""
    envelope = {"before" if op == "d" else "after": row, "op": op, "ts_ms": ts_ms}
    return record(table, offset, json.dumps(envelope, default=_format_value))


def _format_value(value: datetime | Decimal) -> str:
    return (
        value.isoformat().replace("+00:00", "Z")
        if isinstance(value, datetime)
        else str(value)
    )


# Per table: (number of distinct ids, relative frequency of CDC records on its topic).
_SIZES = {
    "regions": (8, 1),
    "targets": (24, 6),
    "users": (12, 5),
    "units": (12, 2),
    "weapons": (20, 2),
    "sensors": (12, 2),
    "detections": (260, 6),
    "weather_events": (70, 4),
    "unit_status_updates": (120, 5),
    "supply_status": (90, 3),
    "cyber_ew_events": (40, 3),
    "engagement_events": (90, 4),
    "roe_updates": (14, 3),
    "alerts": (70, 20),
    "commands": (90, 14),
}
_LABELS = {
    "terrain_type": ("mountain", "swamp", "desert"),
    "classification": vocabulary.CLASSIFICATIONS,
    "target_type": vocabulary.TARGET_TYPES,
    "estimated_intent": vocabulary.INTENTS,
    "threat_level": vocabulary.THREAT_LEVELS,
    "level": vocabulary.THREAT_LEVELS,
    "iff_status": vocabulary.IFF_STATUSES,
    "role": (*vocabulary.ROLES, "commander"),
    "effect": ("jammed", "spoofed"),
    "result": vocabulary.ENGAGEMENT_RESULTS,
    "status": vocabulary.UNIT_STATUSES,
    "sensors.status": vocabulary.SENSOR_STATUSES,
    "alerts.status": vocabulary.ALERT_STATUSES,
    "weather_events.type": vocabulary.WEATHER_TYPES,
    "targets.target_id": tuple(f"T-{i}" for i in range(40)),
    "username": tuple(f"person{i}" for i in range(20)),
    "rules": (
        *(
            '["no_collateral"]',
            '[" Engage_Foe_Only","no_collateral","no_collateral"]',
            "[]",
        )
        * 3,
        *('["other"]', "[null]", "[1]", "{}", '"no_collateral"', "[", "null", "[] []"),
    ),
}
_FREE_TEXT = ("plain", "  two   spaces ", 'Ünï "quoted" \\ 文\t\U0001f600', "x" * 300)
_MAX_VALUES = {
    **dict.fromkeys(
        ("infrastructure_level", "hit_probability", "confidence", "intensity"), 1
    ),
    **{"speed_kmh": 900, "heading_deg": 500, "precipitation_mm": 14},
}
_COORDINATES = (
    (10, 20),
    (-0.002, 179.996),
    (0.002, -179.996),
    (89.996, 0),
    (89.996, 120),
    (10.06, 20),
)
_HOUR_OFFSETS = (-30, 0, 1, 2, 17.999, 18, 200, 354, 355, 700)
_INVALID_VALUES = (
    "n/a",
    "",
    " 1",
    "true",
    "1.00005",
    "2025-02-30T00:00:00Z",
    12,
    [1],
    {"a": 1},
)


class RandomDataGenerator:
    """Generate random rows and CDC records from few ids, times and locations to cause collisions."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._offsets = itertools.count(0, 3)
        self.landed = {
            name: self._landed(name) for name, table in TABLES.items() if table.has_file
        }

    def _landed(self, table_name: str) -> list[dict]:
        rows = [
            self.row(table_name, f"{table_name}-{i}")
            for i in range(_SIZES[table_name][0] * 7 // 8)
        ]
        return rows + self._random.choices(rows, k=len(rows) // 5)

    def _id(self, table_name: str) -> str:
        return f"{table_name}-{self._random.randrange(_SIZES[table_name][0])}"

    def row(self, table_name: str, row_id: str) -> dict:
        values = {
            column: self._value(table_name, column)
            for column in TABLES[table_name].columns
        }
        return values | {"id": row_id}

    def _value(self, table_name: str, column: str):
        table = TABLES[table_name]
        choice = self._random.choice
        draw = self._random.random()
        dtype = table.columns[column]
        is_edge_case = draw > 0.96
        if draw < 0.04:
            return None
        if column in table.parents:
            parent = table.parents[column]
            return choice(
                ["", "nobody"]
                if is_edge_case
                else [f"{parent}-0", *[self._id(parent)] * 2]
            )
        if dtype == TIME:
            hours = (
                choice([-500_000, 600_000]) if is_edge_case else choice(_HOUR_OFFSETS)
            )
            return at(hours, microseconds=choice([0, 0, -1, 1, 999, 60_000_000]))
        if dtype == FLAG:
            return draw < 0.6
        if dtype == MEASURE:
            max_value = _MAX_VALUES.get(column, 100)
            edge_value = choice(
                ["-10", "0", "360", "999999999999999.9999", str(max_value)]
            )
            return Decimal(
                edge_value
                if is_edge_case
                else f"{self._random.uniform(0, max_value):.4f}"
            )
        if dtype == COORDINATE:
            degrees = choice(_COORDINATES)[
                column.startswith("lon")
            ] + self._random.uniform(-0.004, 0.004)
            return Decimal(
                choice(["90", "180", "-180", "-200.5"])
                if is_edge_case
                else f"{degrees:.8f}"
            )
        default = vocabulary.DOMAINS if column == table.domain_column else _FREE_TEXT
        label = choice(
            _LABELS.get(f"{table_name}.{column}") or _LABELS.get(column, default)
        )
        return (
            choice(["", "bogus", f" {label.upper()} ", f"{label}\t"])
            if is_edge_case
            else label
        )

    def records(self, count: int, tables: Iterable[str] = TABLES) -> list[dict]:
        """Generate CDC records with increasing offsets and out-of-order, often tied timestamps."""
        table_names = list(tables)
        sampled_tables = self._random.choices(
            table_names, [_SIZES[name][1] for name in table_names], k=count
        )
        originals = [self._record(name) for name in sampled_tables]
        duplicates = self._random.choices(originals, k=count // 20)
        return [
            entry | {"record_offset": next(self._offsets)}
            for entry in originals + duplicates
        ]

    def _record(self, table_name: str) -> dict:
        choice = self._random.choice
        row_id = self._id(table_name)
        op, before, after = (
            choice("cccruuud"),
            self.row(table_name, row_id),
            self.row(table_name, row_id),
        )
        after |= {
            column: before[column] for column in after if self._random.random() < 0.5
        }
        envelope = {
            "before": self._image(before) if op in "ud" else None,
            "after": None if op == "d" else self._image(after),
            "source": {"ts_ms": 1},
            "op": op,
            "ts_ms": int(at(choice([0, 18, 354, 720])).timestamp()) * 1000
            + choice([0, 0, 1, 2]),
        }
        draw = self._random.random()
        if draw < 0.05:
            envelope[choice(["op", "ts_ms", "before", "after"])] = choice(
                [None, "C", "7", 1.5, [], {}]
            )
        text = json.dumps(
            {"schema": {}, "payload": envelope} if draw > 0.9 else envelope
        )
        if 0.05 <= draw < 0.09:
            text = choice(
                [
                    None,
                    "",
                    "not json",
                    text[:-9],
                    f"[{text}]",
                    f"{text} x",
                    f"{text},true",
                ]
            )
        key = None if 0.09 <= draw < 0.12 else json.dumps({"id": row_id})
        return record("unheard_of" if 0.12 <= draw < 0.13 else table_name, 0, text, key)

    def _image(self, row: dict) -> dict:
        image = {"extra": None} if self._random.random() < 0.05 else {}
        for column, value in row.items():
            draw = self._random.random()
            if draw < 0.015:
                image[column] = self._random.choice(_INVALID_VALUES)
            elif isinstance(value, Decimal) and draw < 0.3:
                image[column] = float(value)
            elif draw < 0.99:
                image[column] = (
                    _format_value(value)
                    if isinstance(value, datetime | Decimal)
                    else value
                )
        return image
