"""Generate test warehouses of fully synthetic data, including corrupted text.

Values are sampled from short lists, so ties, duplicate keys and nulls occur in every combination.
The data is skewed: one item, move, storeroom, table and series each account for about a third of the relevant rows.
"""

import random
import shutil
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablecheck.jobs.warehouse import TARGET_TABLES

CONTROL_TABLES = {"rule_catalog", "check_config", "suite_files"}

NAN, INF = float("nan"), float("inf")

# Includes the default run date and the start of daylight saving time in New York.
DAYS = [date(2024, 2, day) for day in (5, 14, 15, 16, 24, 25, 29)] + [
    date(2024, 3, day) for day in (1, 1, 9, 10)
]
ITEMS = [f"AB-{number:08}" for number in range(60)]
EDGE_CASE_ITEMS = [
    None,
    "",
    " ",
    "ab-00000001",
    " AB-00000001",
    "AB-00000001\n",
    "AB–00000002",
    "--",
    "🔧🔧",
    "N/A",
]
MOVE_TYPES = ["ISSUE", "RECEIPT"] * 4 + [
    "OPENING",
    "RETURN",
    "ADJUST",
    "issue",
    "ISSUE ",
    "",
    None,
]
ACCOUNTS = ["6200-110-01", "6100-130-00\n", "x6100-130-00", "６100-130-00", "", None]
AMOUNTS = [
    "5",
    "10",
    " 10 ",
    "+7",
    "10.0",
    "0",
    "-0.0",
    "-3",
    "10000",
    "10000.5",
    "1e3",
    ".5",
    "5.",
    "1,200",
    "12 EA",
]
AMOUNTS += ["", "\t5", "5\n", "NaN", "٣", "9" * 45, None]
SAMPLES = [
    "[]",
    '[{"CODE":"a"},{"CODE":"a"},{"CODE":null},{"OTHER":1}]',
    ' [ {"CODE":"\\u00e9\\n"}, {"CODE":7}, {"CODE":true}, {"code":"lower"} ] ',
    '[{"CODE":"7"},{"CODE":""},{"CODE":"null"},{"CODE":-1.5},{"CODE":[1,2]},{"A,B":"pair"}]',
    '[{"CODE":"cut off"},{"CO',
    '[{"CODE":"beside a number"},1]',
    '[{"CODE":"beside null"},null]',
    '[{"CODE":"trailing text"}] x',
    '{"CODE":"no array"}',
    "[{'CODE':'single quotes'}]",
    "",
]
MESSAGES = [
    None,
    '"Timeout 30 of 400"',
    ' "Timeout 7 of 8" ',
    '"say \\"\\u0031\\"\\n"',
    '""',
    '"cut',
]
MESSAGES += [
    '"a" b',
    "12",
    "null",
    '{"reason": "X"}',
    '["a"]',
    "plain 1",
    '"DUPLICATE_THRESHOLD_BREACH"',
]
MESSAGES += [
    '{"reason": "DUPLICATE_THRESHOLD_BREACH", "columns_checked": ["A"], "total_count": 9}'
]


def write_empty_warehouse(template_dir: str, output_dir: Path) -> str:
    return _write_warehouse(
        template_dir,
        output_dir,
        {name: [] for name in _generate_tables(random.Random(0))},
    )


def write_edge_case_warehouse(
    template_dir: str, output_dir: Path, seed: int = 1
) -> str:
    return _write_warehouse(
        template_dir, output_dir, _generate_tables(random.Random(seed))
    )


def write_tables(
    template_dir: str, output_dir: Path, **tables: tuple[str, list[tuple]]
) -> str:
    """Write a warehouse from tables given as (space-separated column names, rows). Unlisted columns are null."""
    rows_by_table = {name: [] for name in TARGET_TABLES}
    for name, (columns, rows) in tables.items():
        rows_by_table[name] = [
            dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
    return _write_warehouse(template_dir, output_dir, rows_by_table)


def _write_warehouse(
    template_dir: str, output_dir: Path, tables: dict[str, list[dict]]
) -> str:
    for name in CONTROL_TABLES - tables.keys():
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{template_dir}/{name}.parquet").remove_metadata()
        )
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = len(rows) // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def generate_rows(make_row, count):
        return [make_row(rng, number) for number in range(count)]

    volume_drop_audits, volume_drop_logs = _make_volume_drops(rng)
    return {
        "item_master": add_duplicates(generate_rows(_make_item, 250)),
        "stock_moves": generate_rows(_move, 1500),
        "purchase_lines": add_duplicates(generate_rows(_make_order_line, 300)),
        "storerooms": generate_rows(_make_storeroom, 8),
        "check_results": add_duplicates(
            generate_rows(_make_audit_record, 900) + volume_drop_audits
        ),
        "volume_log": add_duplicates(
            generate_rows(_make_volume_record, 500) + volume_drop_logs
        ),
        "load_reviews": generate_rows(_make_review, 120),
        "events": add_duplicates(generate_rows(_make_event, 80)),
        "orders": generate_rows(_order, 15),
        "lineitem": add_duplicates(generate_rows(_make_shipment, 60)),
        "load_schemas": generate_rows(_make_delivered_schema, 150),
        "source_manifests": generate_rows(_make_manifest, 120),
    }


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_timestamp(rng, day):
    offset = timedelta(
        hours=rng.choice([0, 1, 2, 3, 6, 9, 12, 18, 23]),
        microseconds=rng.choice([0, 0, 0, 1, 999_999]),
    )
    return datetime.combine(day, time()) + offset


def _make_item(rng, _):
    edge_case_texts = [
        None,
        "",
        "  ",
        "\t",
        "\xa0",
        " Bolt",
        "BOLT ",
        "Ölfilter",
        "ölfilter",
        "é" * 100,
        "🔧" * 101,
    ]
    return {
        "itemnum": _skewed_choice(rng, ITEMS[0], ITEMS[:50] + EDGE_CASE_ITEMS),
        "description": (
            rng.choice(edge_case_texts)
            if rng.random() < 0.2
            else f"washer, type {rng.randrange(150)}"
        ),
        "rotating": rng.choice([0, 0, 1, 2, None]),
        "lottype": rng.choice(["LOT", "LOT", "NOLOT", "NOLOT", "lot", "LOT\n", None]),
        "capitalized": rng.choice([0, 1, -1, None]),
        "msdsnum": rng.choice([799, 800, 900, 1000, 1001, 0, -900, 2**40, None]),
        "outside": rng.choice([0, 0, 0, 2, None]),
        "load_date": rng.choice([*DAYS, None]),
    }


def _move(rng, number):
    day = rng.choice(DAYS)
    # Two days are kept clean enough to pass the high-severity checks.
    is_dirty = day not in DAYS[:2]
    move_id = _skewed_choice(
        rng, 7, [*range(-70, 330), 2**16 - 1, 2**16, 2**22, 2**44, 2**50, None, None]
    )
    costs = [
        0.0,
        -0.0,
        -1.0,
        0.25,
        1.0,
        4.0,
        16.0,
        16.01,
        900.0,
        1e12,
        NAN,
        INF,
        -INF,
        None,
    ]
    return {
        "row_id": number * 7919 % 10_007,
        "move_id": move_id,
        "itemnum": _skewed_choice(rng, ITEMS[0], ITEMS + EDGE_CASE_ITEMS * is_dirty),
        "storeroom_id": _skewed_choice(rng, 1, [*range(11), None]),
        "move_type": rng.choice(MOVE_TYPES),
        "quantity": rng.choice(
            [1, 2, 5, 9, 20] * 5 + [0, -4, 5001, 2**33, None] * is_dirty
        ),
        "unit_cost": (
            rng.choice(costs)
            if is_dirty and rng.random() < 0.3
            else rng.randrange(300, 500) / 100
        ),
        "line_cost": rng.choice(
            [Decimal("4.00"), Decimal("-0.01"), Decimal("999999999999.99"), None]
        ),
        "currency": _skewed_choice(
            rng,
            "EUR",
            ["USD", "USD", "SEK", "eur"] + ["USD ", "", "€", None] * is_dirty,
        ),
        "gl_account": _skewed_choice(rng, "6100-130-00", ACCOUNTS),
        "lotnum": None if day == DAYS[5] else rng.choice(["L1", "", "  ", "\t", None]),
        "po_line_id": _skewed_choice(rng, 3, [*range(90), *[None] * 20]),
        "ref_move_id": rng.choice(
            [(move_id or 0) - 1] * 12
            + [None, None, 7, move_id, rng.randrange(-90, 400)]
        ),
        "memo": rng.choice([None, None, "", "ü" * 200, "x" * 201]),
        "moved_at": rng.choice(
            [
                *[_random_timestamp(rng, day)] * 8,
                _random_timestamp(rng, day + timedelta(1)),
                datetime(1970, 1, 1),
                None,
            ]
        ),
        "loaded_at": _random_timestamp(
            rng,
            day + timedelta(1 if day == DAYS[2] else rng.choice([0, 0, 0, 0, 1, 7])),
        ),
        "load_date": None if rng.random() < 0.05 else day,
    }


def _make_order_line(rng, _):
    dates = ["2024-02-15", "2024-02-29", "2024-03-01", "2024-03-02"]
    dates += ["2023-02-29", "2024-2-5", "2024-02-05 10:00", "", None]
    return {
        "po_line_id": _skewed_choice(rng, 3, [*range(80), None]),
        "ponum": rng.choice([f"PO{rng.randrange(40):08}"] * 6 + ["", " ", "po1", None]),
        "line_no": rng.choice([*range(9), None]),
        "itemnum": rng.choice(ITEMS + EDGE_CASE_ITEMS),
        "vendor_code": rng.choice(["V1000", "V2000", "V10", "Ü1000", None]),
        "order_qty": rng.choice(AMOUNTS),
        "unit_price": rng.choice(AMOUNTS),
        "order_date": rng.choice(dates),
        "buyer_email": rng.choice(
            ["a.b@plant.example"] * 4 + ["A@plant.example", "nobody", None]
        ),
        "load_date": rng.choice([*DAYS, None]),
    }


def _make_storeroom(rng, number):
    return {
        "storeroom_id": number,
        "room_name": rng.choice(["Main", "Main", "", None]),
        "site": rng.choice(["North", "North", "north", "Süd", None]),
        "load_date": rng.choice([DAYS[0], None]),
    }


def _make_audit_record(rng, number):
    series_keys = [
        (table, rule, name)
        for table in "abc"
        for rule in ("RT10", "RT20")
        for name in ("code", "a,b", None)
    ]
    table, rule_id, column_name = _skewed_choice(
        rng, ("a", "RT10", "CODE"), series_keys
    )
    status = rng.choice(
        ["PASS"] * (40 if table == "c" else 4) + ["FAIL"] * 4 + ["ERROR"] * 2
    )
    total = rng.choice([0, 32, 160, 20_000, 2**34])
    failed = 0 if status == "ERROR" else min(total, rng.choice([0, 1, 1, 3, 29]))
    start = datetime(2024, 2, 5, rng.choice([0, 5, 23])) + timedelta(rng.randrange(25))
    schema = "RAW" if table == "a" else "CORE"
    return {
        "rule_id": rule_id,
        "rule_type": {"RT10": "NULL_CHECK", "RT20": "RANGE_CHECK"}[rule_id],
        "database_name": "DW",
        "schema_name": schema,
        "table_name": table,
        "column_name": column_name,
        "threshold": 0.01,
        "severity": rng.choice(["HIGH", "high", "LOW", None]),
        "total_record_count": total,
        "failed_record_count": failed,
        "passed_record_count": total - failed,
        "failure_percentage": failed / total if total else 0.0,
        "rule_status": status,
        "is_threshold_breached": status == "FAIL",
        "start_time": start,
        "end_time": start + timedelta(seconds=2),
        "execution_duration_sec": rng.choice([0.0, 0.5, 2.0, 64.0]),
        "query_id": f"q{number * 7919 % 10_007}",
        "source_type": "TABLE",
        "source_location": f"DW.{schema}.{table}",
        "failed_sample_data": rng.choice(SAMPLES),
        "error_message": rng.choice(MESSAGES),
        "execution_mode": "SPARK",
        "created_timestamp": start + timedelta(rng.choice([0, 0, 12])),
        "updated_timestamp": start,
    }


def _make_volume_record(rng, _):
    return {
        "table_name": _skewed_choice(
            rng, "a", ["b", "c", "c", "A", "", "stock_moves", None]
        ),
        "load_date": (
            None
            if rng.random() < 0.05
            else date(2023, 12, 25) + timedelta(rng.randrange(72))
        ),
        "record_count": rng.choice(
            [0, 49, 50, 100, 100, 100, 101, 150, 151, 2**35, None]
        ),
    }


def _make_volume_drops(rng):
    """Build audit and volume records for a table whose row count drops.

    Covers a drop of exactly half, larger drops with and without an error, a drop after a date gap, and a zero baseline.
    """
    loads = [
        (1, 100, "PASS"),
        (2, 50, "PASS"),
        (3, 24, "PASS"),
        (4, 11, "ERROR"),
        (6, 1, "PASS"),
    ]
    loads += [(7, 0, "PASS"), (8, 0, "PASS")]
    audit_records, volume_records = [], []
    for day, count, last_status in loads:
        volume_records.append(
            {"table_name": "d", "load_date": date(2024, 2, day), "record_count": count}
        )
        for status in ("PASS", last_status):
            overrides = {
                "table_name": "d",
                "schema_name": "CORE",
                "source_location": "DW.CORE.d",
                "rule_status": status,
            }
            audit_records.append(
                _make_audit_record(rng, 1000 + len(audit_records))
                | overrides
                | {"start_time": datetime(2024, 2, day, 23)}
            )
    return audit_records, volume_records


def _make_review(rng, number):
    return {
        "review_id": number,
        "table_name": rng.choice("abcz"),
        "load_date": date(2024, 1, 10) + timedelta(rng.randrange(40)),
        "is_incident": rng.choice([True, False, False, None]),
    }


def _make_event(rng, number):
    timestamps = [
        datetime(2024, 1, 15),
        datetime(2024, 1, 15, 23, 59, 59, 999_999),
        datetime(2024, 1, 16),
        None,
    ]
    return {
        "event_id": number,
        "ts": rng.choice(timestamps),
        "user_id": rng.choice([1, 2, 3, None]),
        "event_type": rng.choice(["view", "View", "click", "🔧🔧🔧", None]),
        "value": rng.choice([1.0, 50.0, 100.0, NAN, None]),
    }


def _order(rng, number):
    return {
        "o_orderkey": number,
        "o_orderdate": rng.choice([datetime(1995, 1, 2), datetime(1995, 1, 3), None]),
    }


def _make_shipment(rng, _):
    ship_date = rng.choice([datetime(1995, 1, 1), datetime(1995, 1, 2), None])
    return {
        "l_orderkey": rng.randrange(20),
        "l_linenumber": rng.choice([1, 2, None]),
        "l_shipdate": ship_date,
    }


def _make_delivered_schema(rng, number):
    names = [
        "itemnum",
        " ITEMNUM ",
        "quantity",
        "Unit_Cost",
        "moved_at",
        "storeroom_id",
        "move_id",
    ]
    names += ["Größe", "a.b", None]
    types = [
        "string",
        " BIGINT",
        "bigint",
        "decimal(9,2)",
        "date",
        "timestamp_ntz",
        "datetime",
        "boolean",
        None,
    ]
    columns = [
        {"column_name": rng.choice(names), "data_type": rng.choice(types)}
        for _ in range(14)
    ]
    return {
        "schema_id": number * 7919 % 10_007,
        "table_name": _skewed_choice(
            rng, "stock_moves", ["STOCK_MOVES", "item_master", "other", " other", None]
        ),
        "load_date": rng.choice([*DAYS, None]),
        "delivered_columns": rng.choice(
            [columns, columns, columns, [*columns[:5], None], [], None]
        ),
    }


def _make_manifest(rng, number):
    totals = [
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("9999999999999999.99"),
        None,
    ]
    return {
        "manifest_id": number * 7919 % 10_007,
        "batch_id": _skewed_choice(rng, 1, range(60)),
        "table_name": rng.choice(
            [
                "stock_moves",
                "Purchase_Lines",
                "STOREROOMS",
                "storerooms",
                "unknown",
                None,
            ]
        ),
        "load_date": rng.choice([*DAYS, date(2024, 3, 11), None]),
        "declared_at": datetime(2024, 3, rng.choice([1, 2])),
        "row_count": rng.choice([0, 0, 0, 4, -1, 2**40, None]),
        "quantity_total": rng.choice(totals),
        "amount_total": rng.choice(totals),
    }
