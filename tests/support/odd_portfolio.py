"""Generate small versions of all input tables, with many invalid records, ties and hot keys.

All data is synthetic, including the corrupt files and malformed messages.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from urllib.parse import quote_plus

from rentfold.period import add_months
from rentfold.sources.extracts import SOURCES
from tests.support.small_portfolio import make_staged_fact, make_stored_fact
from tests.support.tables import csv_bytes

_CITIES = ["Ålvik", "Ålvik", "ålvik", "Brenholt", 'Port "Sel", Upper']
_PADDING = [" ", "\t", "\r\n", "\u00a0", "\u3000", "\u0085"]
_BAD_VALUES = {
    "string": [None, "", " ", "high", "1", "NULL", "~\u200b"],
    "date": [
        None,
        "",
        "2026-3-4",
        "24/03/2026",
        "20260304",
        "2026-03",
        "2026-02-30",
        "9999-12-31",
        "2026-01-01 10:00",
    ],
    "double": [
        None,
        "",
        "+5",
        "005",
        "5.",
        ".5",
        "1.2e2",
        "0",
        "-1",
        "$5",
        "1,200",
        "5d",
        "NaN",
        "inf",
        "1e999",
        "٣",
    ],
    "int": [None, "", "Y", "true", "1.0", "01", "2"],
}
_FILE_FAULTS = [
    lambda content: None,
    lambda content: b"",
    lambda content: content.lstrip().splitlines()[0] + b"\n\n",
    lambda content: content + "café\n".encode("latin-1"),
    lambda content: content + b'x,"cut off',
    lambda content: content.replace(b",", b";"),
    lambda content: content + b"," * 12 + b"\n",
    lambda content: b"other\nvalue\n",
]
_LOAD_FAULTS = [
    {"total_units": -1},
    {"total_units": 2**31},
    {"occupied_units": 5},
    {"open_orders": None},
    {"open_orders": -3},
    {"resolved_orders": -(2**63)},
    {"sla_eligible_orders": 6},
    {"sla_compliant_orders": 9},
    {"missing_response_orders": 2},
    {"energy_kwh": float("nan")},
    {"energy_kwh": -0.005},
    {"floor_area_sqm": float("inf")},
    {"earned_monthly_rent_usd": 1e16},
]
_OBJECT_KEYS = [
    "raw/units.csv",
    "raw/a b+c.CSV",
    "raw/100%.csv",
    'raw/"quoted"\\tab\t.csv',
    "raw/bü/😀\x7f.csv",
    "raw/units.csv.gz",
    "Raw/units.csv",
    "audit/0a.json",
    "curated/property_month_kpis/month=2026-01-01/0.parquet",
    "curated/property_month_kpis/month=2026-02-01/deep/0.parquet",
    "curated/property_month_kpis/month=2025-13/0.parquet",
    "curated/property_month_kpis/month=2026-03-01.parquet",
    "curated/property_month_kpis/month=2026-04-01/_SUCCESS",
]
_NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)


def _random_amount(rng, upper_bound):
    """Return a random multiple of 1/8 below `upper_bound`.

    Eighths sum exactly as doubles, so totals do not depend on row order, and halfway values exercise rounding.
    """
    return rng.randrange(1, upper_bound * 8) / 8


def _generate_leases(rng, unit_id):
    start = add_months(date(2025, 9, 1), rng.randrange(6)) - timedelta(
        rng.choice([0, 1, 12])
    )
    for index in range(rng.randrange(4)):
        end = add_months(start + timedelta(20), rng.randrange(1, 7)) - timedelta(
            rng.choice([1, 1, 2, 15])
        )
        yield f"L{unit_id}-{index}", unit_id, start, (
            None if rng.random() < 0.15 else end
        ), _random_amount(rng, 2000)
        start = end + timedelta(rng.choice([0, 1, 1, 1, 2, 40]))


def _generate_work_order(rng, order_id, unit_id):
    opened = date(2025, 11, 20) + timedelta(rng.randrange(230))
    closed = (
        opened + timedelta(rng.choice([0, 1, 3, 7, 45, 120]))
        if rng.random() < 0.8
        else None
    )
    priority = rng.choice(["CRITICAL", "HIGH", "MEDIUM", "LOW"])
    hours = rng.choice([None, 0, 4, 4.5, 12, 48, 72, 73])
    return (
        order_id,
        unit_id,
        opened,
        closed,
        priority,
        hours,
        _random_amount(rng, 500),
        "RESOLVED" if closed else "OPEN",
    )


def _generate_property_rows(rng, property_id, unit_count):
    """Generate one property's rows for each source."""
    units = [f"{property_id}-{index:02d}" for index in range(unit_count)]
    return [
        [(property_id, f"House\n{property_id}", rng.choice(_CITIES))],
        [
            (unit, property_id, _random_amount(rng, 200), int(rng.random() < 0.85))
            for unit in units
        ],
        [lease for unit in units for lease in _generate_leases(rng, unit)],
        [
            _generate_work_order(rng, f"W{unit}-{index}", unit)
            for unit in units
            for index in range(rng.randrange(8))
        ],
        [
            (
                f"R{unit}-{month}-{day}",
                unit,
                add_months(date(2025, 12, 1), month).replace(day=day),
                _random_amount(rng, 900),
            )
            for unit in units
            for month in range(7)
            for day in rng.choices([[], [1], [28], [1, 15]], [3, 14, 2, 1])[0]
        ],
    ]


def _stringify_row(row):
    return tuple(None if value is None else str(value) for value in row)


def _inject_dirty_data(rng, rows, source):
    def maybe_corrupt(value, sql_type):
        if rng.random() < 0.025:
            return rng.choice(_BAD_VALUES[sql_type])
        return (
            f"{rng.choice(_PADDING)}{value or ''}{rng.choice(_PADDING)}"
            if rng.random() < 0.04
            else value
        )

    for clean_row in rows:
        row = tuple(
            map(maybe_corrupt, _stringify_row(clean_row), source.types.values())
        )
        yield row
        if rng.random() < 0.05:
            yield from [tuple(value or "" for value in row)] * rng.randrange(1, 4)
        if rng.random() < 0.03:
            yield *row[:-1], f"{row[-1]}{rng.choice(' 0')}"


def _generate_raw_tables(rng):
    properties = [
        _generate_property_rows(rng, f"{index:04d}", rng.randrange(9))
        for index in range(2, 22)
    ]
    # The last two property records arrive only through a delivery.
    for property_rows in properties[-2:]:
        property_rows[0].clear()
    tables = {
        source.raw_table: [
            row
            for property_rows in properties
            for row in _inject_dirty_data(rng, property_rows[position], source)
        ]
        for position, source in enumerate(SOURCES)
    }
    for source, rows in zip(
        SOURCES, _generate_property_rows(rng, "0001", 40), strict=True
    ):
        tables[source.raw_table] += map(_stringify_row, rows)
    tables["raw_units"].append(("shared", "0001", "500", "1"))
    tables["raw_work_orders"] += [
        _stringify_row(_generate_work_order(rng, f"S{index}", "shared"))
        for index in range(200)
    ]
    for index in range(70):
        start = date(2025, 12, 1) + timedelta(rng.randrange(220))
        tables["raw_leases"].append(
            _stringify_row(
                (f"S{index}", "shared", start, start + timedelta(rng.randrange(6)), 50)
            )
        )
    return tables


def _generate_late_rows(rng, raw_tables):
    """Generate late-arriving rows for existing properties, per source.

    These include duplicates, key conflicts, overlapping leases and repeated meter readings.
    """
    property_row, unit_row, lease_row, order_row, reading_row = (
        rng.choice(raw_tables[source.raw_table]) for source in SOURCES
    )
    return [
        (
            [(property_row[0], "Renamed", "Brenholt")]
            if property_row[0] != "0001" and rng.random() < 0.3
            else [property_row]
        ),
        [(unit_row[0], "0003", "10", "1")],
        [(f"{lease_row[0]}-again", *lease_row[1:])],
        [
            (order_row[0], "0001-01", *order_row[2:]),
            _generate_work_order(rng, f"late-{rng.random()}", "0001-02"),
        ],
        [(f"{reading_row[0]}-again", *reading_row[1:])],
    ]


def _generate_csv_file(rng, source, rows):
    column_order = rng.sample(range(len(source.columns)), len(source.columns))
    header = [
        *(source.columns[position] for position in column_order),
        "note",
        source.key,
    ]
    lines = [
        [
            *(row[position] for position in column_order),
            *rng.choice([[], ['5" pipe, "old"', "x"]]),
        ]
        for row in rows
    ]
    content = csv_bytes(header, lines, rng.choice(["\r\n", "\n"]))
    return (
        rng.choice([b"", b"\xef\xbb\xbf", b"\n"])
        + content
        + rng.choice([b"", b"\r\n", b'6" pipe', b'"a"b,\n""\n'])
    )


def _generate_extract_files(rng, raw_tables):
    deliveries = []
    for index in range(20, 26 + len(_FILE_FAULTS)):
        source_rows = zip(
            SOURCES,
            _generate_property_rows(rng, f"{index:04d}", 2),
            _generate_late_rows(rng, raw_tables),
            strict=True,
        )
        deliveries.append(
            {
                source.filename: _generate_csv_file(rng, source, new_rows + late_rows)
                for source, new_rows, late_rows in source_rows
            }
        )
    for delivery, inject_fault in zip(reversed(deliveries), _FILE_FAULTS, strict=False):
        filename = rng.choice(list(delivery))
        delivery[filename] = inject_fault(delivery[filename])
    deliveries += [
        deliveries[0],
        {**deliveries[0], "notes.txt": b"\xff"},
        {"Units.csv": b"unit_id\n1\n"},
    ]
    return [
        (delivery_id, filename, _NOON + timedelta(minutes=rng.randrange(5000)), content)
        for delivery_id, delivery in enumerate(deliveries, 1)
        for filename, content in delivery.items()
        if content is not None
    ]


def _generate_stored_objects(rng):
    return [
        (
            bucket,
            key,
            version,
            rng.choice([0, 10, 20, 30, 40, 50, 60]),
            f'"tag{rng.randrange(99)}"',
            rng.choice([None, "text/csv"]),
            _NOON + timedelta(days=rng.randrange(2)),
        )
        for bucket, versions in {
            "plain": [None],
            "versioned": ["v1", "v2", "v3"],
            "mixed": [None, "v1"],
        }.items()
        for key in _OBJECT_KEYS
        for version in versions
        if rng.random() < 0.85
    ]


def _generate_s3_record(rng, objects):
    bucket, key, version, _, etag, *_ = rng.choice(objects)
    object_fields = {
        "key": rng.choices(
            [quote_plus(key, "/"), key, "raw/%zz%C3%ED%A0%80%.csv", None], [20, 2, 1, 1]
        )[0],
        "eTag": rng.choice([etag, etag.strip('"'), "stale", None]),
        "versionId": rng.choices([version, "", None, "gone"], [10, 2, 4, 1])[0],
    }
    return {
        "eventSource": rng.choices(["aws:s3", "aws:sqs", None], [20, 1, 1])[0],
        "eventName": rng.choices(
            ["ObjectCreated:Put", "ObjectRemoved:Delete", None], [20, 1, 1]
        )[0],
        "s3": {
            "bucket": {"name": bucket} if rng.random() < 0.97 else None,
            "object": object_fields,
        },
    }


def _generate_arrival_events(rng, objects):
    bodies = [
        json.dumps(
            {"Records": [_generate_s3_record(rng, objects) for _ in range(size)]}
        )
        for size in [1, 1, 2, 9] * 15
    ]
    bodies += [
        None,
        "",
        "{}",
        "[]",
        '{"Records": []}',
        '{"Records": {}}',
        '{"Records": [null, {}]}',
    ]
    bodies += [
        bodies[0],
        bodies[3][:-9],
        bodies[3] + "}",
        f"[{bodies[0]}]",
        "{'Records': [{}]}",
    ]
    messages = [
        (message_id, _NOON + timedelta(minutes=20 * rng.randrange(60)), body)
        for message_id, body in enumerate(bodies)
    ]
    return messages + rng.choices(messages, k=25) + [messages[3]] * 40


def _generate_measures(rng):
    units = rng.randrange(4)
    resolved = rng.randrange(4)
    compliant = rng.randint(0, resolved)
    return {
        "total_units": units,
        "occupied_units": rng.randint(0, units),
        "earned_monthly_rent_usd": rng.choice([0.0, 100.25, 900.0]),
        "resolved_orders": resolved,
        "sla_eligible_orders": resolved,
        "sla_compliant_orders": compliant,
        "sla_noncompliant_orders": resolved - compliant,
        "missing_response_orders": 0,
        "energy_kwh": rng.randrange(900) / 4,
        "floor_area_sqm": rng.choice([None, 0.0, 50.0, 120.5, 300.0]),
    }


def _generate_mart_tables(rng):
    property_ids = [f"{index:04d}" for index in range(14)]
    months = [add_months(date(2024, 11, 1), n) for n in range(19)]
    facts = [
        make_stored_fact(property_id, month, **_generate_measures(rng))
        for property_id in property_ids
        for month in months
        if rng.random() < 0.8
    ]
    facts += [
        make_stored_fact(property_id, months[-1], total_units=0, occupied_units=0)
        for property_id in ("0001 ", "unlet")
    ]
    return {
        "dim_property": [
            (property_id, f"House\n{property_id}", rng.choice(_CITIES))
            for property_id in [*property_ids[1:], "0001 ", "unlet"]
        ],
        "dim_month": [(month,) for month in months[1:]],
        "fact_property_month": facts,
    }


def _generate_staged_loads(rng):
    def generate_load():
        first_month = add_months(date(2026, 3, 1), rng.randrange(4))
        overrides = [
            {},
            {},
            {"energy_kwh": 2.675},
            {"energy_kwh": -0.004},
            {"floor_area_sqm": None},
            _generate_measures(rng),
        ]
        return [
            make_staged_fact(None, property_id, month, **rng.choice(overrides))[1:]
            for property_id in ("0001", f"{rng.randrange(2, 6):04d}")
            for month in (first_month, add_months(first_month, 1))
        ]

    def generate_modified_load(transform_first_row):
        first_row, *other_rows = generate_load()
        return [*transform_first_row(first_row), *other_rows]

    loads = [generate_load() for _ in range(16)]
    for invalid_values in _LOAD_FAULTS:
        first_row, *other_rows = generate_load()
        loads.append(
            [make_staged_fact(None, *first_row[:2], **invalid_values)[1:], *other_rows]
        )
    loads += [
        generate_modified_load(lambda row: []),
        generate_modified_load(lambda row: [row, row, (*row[:-1], 1.0)]),
        generate_modified_load(lambda row: [(None, *row[1:])] * 2),
        generate_modified_load(lambda row: [("unknown", *row[1:])]),
        [make_staged_fact(None, "0002", date(2026, 3, 15))[1:]],
    ]
    rng.shuffle(loads)
    return [(load_id, *row) for load_id, rows in enumerate(loads, 1) for row in rows]


def generate_edge_case_portfolio(seed):
    """Generate rows for every input table in random order, keyed by table name."""
    rng = random.Random(seed)
    raw_tables = _generate_raw_tables(rng)
    objects = _generate_stored_objects(rng)
    tables = {
        **raw_tables,
        **_generate_mart_tables(rng),
        "stage_property_month": _generate_staged_loads(rng),
        "extract_files": _generate_extract_files(rng, raw_tables),
        "stored_objects": objects,
        "arrival_events": _generate_arrival_events(rng, objects),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
