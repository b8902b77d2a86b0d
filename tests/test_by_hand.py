"""Test jobs against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablecheck.jobs import get_all_jobs
from tests import made_up
from tests.helpers import normalize_and_sort, tuples

VOLUME_COLUMNS = "table_name load_date record_count"


def feb(day: int) -> date:
    return date(2024, 1, 31) + timedelta(day)


def at(day: int, seconds: float = 0) -> datetime:
    return datetime(2024, 2, day) + timedelta(seconds=seconds)


@pytest.fixture
def warehouse(spark, small_dir, tmp_path):
    """Factory that writes tables given as (column names, rows) and returns a function to run a job on them."""

    def create_warehouse(**tables):
        data_dir = made_up.write_tables(small_dir, tmp_path, **tables)
        return lambda job, **options: tuples(
            get_all_jobs()[job](spark, data_dir, **options)
        )

    return create_warehouse


def test_volume_day_drop(warehouse):
    run = warehouse(
        item_master=("load_date", [(feb(14),)] * 2 + [(feb(15),)] * 10 + [(None,)])
    )
    empty_tables = [
        (name, 0, 0, 0.0) for name in ("purchase_lines", "stock_moves", "storerooms")
    ]
    for day, expected in {14: (0, 2, 0.0), 15: (2, 10, -4.0), 16: (10, 0, 1.0)}.items():
        assert run("volume_day_drop", run_date=feb(day)) == [
            ("item_master", *expected),
            *empty_tables,
        ]


def test_latest_volumes_and_recent_average_use_last_seven_rows(warehouse):
    latest = [(20, 10), (20, 10), (20, None), (9, 40), (8, 0), (7, 20), (6, 40)]
    rows = [("a", feb(day), count) for day, count in [*latest, (6, 39), (1, 999)]] + [
        ("a", None, 999)
    ]
    run = warehouse(
        volume_log=(VOLUME_COLUMNS, [*rows, ("A", None, None), (None, feb(1), 5)])
    )
    ranked_rows = [
        ("a", feb(day), count, rank)
        for rank, (day, count) in enumerate(latest, start=1)
    ]
    assert run("latest_volumes") == normalize_and_sort(
        [*ranked_rows, ("A", None, None, 1)]
    )
    assert run("volume_recent_average") == [
        ("A", 1, None, None, None),
        ("a", 7, feb(6), feb(20), 20.0),
    ]


def test_volume_anomaly(warehouse):
    rows = [
        ("a", feb(1), 100),
        ("a", feb(1), 7),
        ("a", feb(2), 50),
        ("a", feb(3), None),
        ("a", feb(20), 30),
    ]
    rows += [
        ("b", feb(1), 0),
        ("b", feb(2), 5),
        ("c", feb(1), 1000),
        *(("c", feb(day), 10) for day in range(2, 10)),
    ]
    actual = warehouse(volume_log=(VOLUME_COLUMNS, rows))("volume_anomaly")
    assert actual[:5] == [
        ("a", feb(1), 100, None, 0.0, False),
        ("a", feb(2), 50, 100.0, 0.5, False),
        ("a", feb(20), 30, 75.0, 0.6, True),
        ("b", feb(1), 0, None, 0.0, False),
        ("b", feb(2), 5, 0.0, 0.0, False),
    ]
    assert [row[3] for row in actual[-2:]] == [1060 / 7, 10.0]


def test_missing_load_days(warehouse):
    rows = [
        ("a", feb(25), 0),
        ("a", feb(26), None),
        ("a", feb(29), 1),
        ("a", feb(29), 1),
        ("a", feb(31), 1),
    ]
    rows += [
        ("b", feb(28), 1),
        ("b", feb(30), 1),
        ("c", feb(31), 1),
        (None, feb(1), 1),
        ("d", None, 1),
    ]
    assert warehouse(volume_log=(VOLUME_COLUMNS, rows))("missing_load_days") == [
        ("a", feb(27), feb(28), 2, False),
        ("a", date(2024, 3, 1), date(2024, 3, 1), 1, True),
        ("b", feb(29), feb(29), 1, False),
    ]


def test_run_volume_monitor(warehouse, tmp_path):
    loads = {1: 100, 2: 4, 3: 4, 4: 4, 5: 4, 6: 4, 7: 4, 8: 4, 9: 2, 11: 1, 12: 900}
    checks = [
        (1, "ITEM_MASTER", True),
        (2, "item_master", True),
        (3, "Gone", True),
        (4, "storerooms", False),
    ]
    run = warehouse(
        item_master=(
            "load_date",
            [(feb(day),) for day, count in loads.items() for _ in range(count)]
            + [(None,)],
        ),
        check_config=(
            "check_id table_name is_active rule_id",
            [(*row, "RT10") for row in [*checks, (5, None, True)]],
        ),
    )
    assert run(
        "run_volume_monitor",
        first_date=feb(9),
        last_date=feb(11),
        out_dir=tmp_path / "out",
    ) == normalize_and_sort(
        [
            *(
                ("gone", feb(day), None, None, None, None, None, "ERROR")
                for day in (9, 10, 11)
            ),
            ("item_master", feb(9), 2, 4, 4.0, 0.5, 0.5, "PASS"),
            ("item_master", feb(10), 0, 2, 26 / 7, 1.0, 1.0, "NO_LOAD"),
            (
                "item_master",
                feb(11),
                1,
                0,
                26 / 7,
                0.0,
                (26 / 7 - 1) / (26 / 7),
                "FAIL",
            ),
        ]
    )
    strict_results = run(
        "run_volume_monitor", run_date=feb(9), max_drop=0.4, out_dir=tmp_path / "out"
    )
    assert [row[-1] for row in strict_results] == ["ERROR", "FAIL"]
    assert [
        path.name for path in tmp_path.glob("out/*/table_version=2/run_date=*")
    ] == ["run_date=2024-02-09"]


def test_volume_baseline_uses_previous_loads_regardless_of_age(warehouse):
    run = warehouse(
        storerooms=("load_date", [(date(2001, 1, 1),)] * 5 + [(feb(1),), (feb(9),)]),
        check_config=(
            "check_id table_name is_active rule_id",
            [(1, "storerooms", True, "RT10")],
        ),
    )
    assert run("run_volume_monitor", run_date=feb(9)) == [
        ("storerooms", feb(9), 1, 0, 3.0, 0.0, 2 / 3, "FAIL")
    ]


def test_site_volume_drop(warehouse):
    moves = [(1, feb(1))] * 3 + [
        (2, feb(1)),
        (1, feb(2)),
        (3, feb(4)),
        (9, feb(4)),
        (None, feb(4)),
        (1, None),
    ]
    run = warehouse(
        storerooms=("storeroom_id site", [(1, "North"), (2, "North"), (3, None)]),
        stock_moves=("storeroom_id load_date", moves),
    )
    assert run("site_volume_drop") == [
        ("North", feb(1), 0, 4, 0.0),
        ("North", feb(2), 4, 1, 0.75),
        ("North", feb(3), 1, 0, 1.0),
        (None, feb(4), 0, 3, 0.0),
    ]


def test_load_lateness(warehouse):
    moves = [(feb(1), at(1), at(1, delay + 0.999)) for delay in range(19)] + [
        (feb(1), at(1), at(2))
    ]
    moves += [
        (feb(1), at(9), at(1, 86_399.5)),
        (feb(2), None, at(3)),
        (None, at(1), at(2)),
    ]
    actual = warehouse(stock_moves=("load_date moved_at loaded_at", moves))(
        "load_lateness"
    )
    assert actual == [(feb(1), 21, 1, 9, 18, 86_400), (feb(2), 1, 1, None, None, None)]


def test_orphan_check(warehouse):
    moves = [
        (1, "A", 1, 1),
        (2, None, None, None),
        (3, "a", 1, None),
        (4, "A ", 2, 2),
        (5, "A", None, 2),
    ]
    run = warehouse(
        stock_moves=("row_id itemnum storeroom_id po_line_id", moves),
        item_master=("itemnum", [("A",), ("A",), (None,)]),
        storerooms=("storeroom_id", [(1,)]),
        purchase_lines=("po_line_id", [(1,), (None,)]),
    )
    assert run("orphan_check") == [
        (3, True, False, False),
        (4, True, True, True),
        (5, False, False, True),
    ]


def test_over_receipt_check(warehouse):
    lines = [
        (1, "99", None),
        (1, "4", feb(2)),
        (1, " 5.5 ", feb(2)),
        (1, "12 EA", feb(3)),
        (2, "7", feb(1)),
    ]
    moves = [
        (1, 10, at(1), 1, "RECEIPT", 500),
        (2, 10, at(1), 1, "RECEIPT", 8),
        (3, 11, at(1), 1, "RECEIPT", -2),
        (4, 12, at(1), 1, "receipt", 500),
        (5, None, at(1), 1, "RECEIPT", 500),
        (6, 13, at(1), 1, "RECEIPT", None),
        (7, 14, at(2), 2, "RECEIPT", 7),
        (8, 14, at(1), 2, "RECEIPT", 500),
    ]
    run = warehouse(
        purchase_lines=("po_line_id order_qty load_date", [*lines, (3, "-1", feb(1))]),
        stock_moves=("row_id move_id loaded_at po_line_id move_type quantity", moves),
    )
    assert run("over_receipt_check") == [(1, 5.5, 2, 6)]


def test_lot_number_check(warehouse):
    items = [("A", "LOT", feb(2))] * 2 + [
        ("A", "NOLOT", feb(2)),
        ("A", "lot", feb(5)),
        ("B", "LOT", None),
    ]
    moves = [
        (1, "A", None, feb(1)),
        (2, "A", "  ", feb(2)),
        (3, "A", "\t", feb(3)),
        (4, "A", None, feb(4)),
    ]
    moves += [
        (5, "A", "", feb(5)),
        (6, "A", None, None),
        (7, "B", None, feb(9)),
        (8, None, None, feb(9)),
    ]
    run = warehouse(
        item_master=("itemnum lottype load_date", [*items, (None, "LOT", feb(1))]),
        stock_moves=("row_id itemnum lotnum load_date", moves),
    )
    assert run("lot_number_check") == [
        (2, "A", feb(2), feb(2)),
        (4, "A", feb(4), feb(2)),
    ]


def test_order_vendor_check(warehouse):
    vendors = {
        "clear": ["V", "V", "v", None, None],
        "tied": ["V", "V", "W", "X"],
        " ": ["V", "V", "W"],
    }
    lines = [
        (order, line_no, vendor)
        for order, codes in vendors.items()
        for line_no, vendor in enumerate(codes)
    ]
    actual = warehouse(purchase_lines=("ponum line_no vendor_code", lines))(
        "order_vendor_check"
    )
    assert actual == [(None, "clear", 2, None, "v", "V", 2, 3)]


def test_failure_hotspots(warehouse):
    """The overall failure rate is 50%. Storeroom 1 has 2 excess failures, and four segments tie with 1 each."""
    moves = (
        [(feb(1), 1, "X", 0)] * 2
        + [(None, 1, None, 0)] * 2
        + [(feb(1), 2, None, 5)] * 4
    )
    run = warehouse(
        stock_moves=("load_date storeroom_id move_type quantity", moves),
        rule_catalog=(
            "rule_id rule_name",
            [("P", "POSITIVE_CHECK"), ("N", "NULL_CHECK")],
        ),
        check_config=(
            "check_id rule_id table_name column_names is_active",
            [
                (1, "P", "stock_moves", "quantity", True),
                (2, "N", "stock_moves", "quantity", True),
            ],
        ),
    )
    assert run("failure_hotspots") == [
        (1, 1, None, 1, None, 4, 4, 2.0),
        (1, 2, None, None, "X", 2, 2, 1.0),
        (1, 3, None, 1, "X", 2, 2, 1.0),
    ]


def test_failure_episodes(warehouse):
    history = [
        ("q1", 1, "FAIL", 0.2),
        ("q1", 1, "FAIL", 0.2),
        ("q2", 2, "ERROR", 0.0),
        ("q3", 3, "FAIL", 0.4),
    ]
    history += [("q4", 3, "PASS", 0.9), ("q5", 3, "FAIL", 0.1), ("q6", 4, "ERROR", 0.0)]
    records = [
        ("t", "R", query_id, at(day), status, failure_rate)
        for query_id, day, status, failure_rate in history
    ]
    columns = (
        "source_location rule_id query_id start_time rule_status failure_percentage"
    )
    assert warehouse(check_results=(columns, records))("failure_episodes") == [
        ("q1", "t", "R", None, at(1), 2, 0.4, at(3)),
        ("q5", "t", "R", None, at(3), 1, 0.1, None),
    ]


def test_incomplete_runs(warehouse):
    run_days = {
        ("t", "full"): [1, 2, 3, 5, 6, 7],
        ("t", None): [2, 6, 6],
        ("other", "gap"): [1, 4, 7],
    }
    records = [
        (table, "R", column, at(day, 86_399))
        for (table, column), days in run_days.items()
        for day in days
    ]
    actual = warehouse(
        check_results=("source_location rule_id column_name start_time", records)
    )("incomplete_runs")
    assert actual == [("t", "R", None, feb(day), feb(2), feb(6)) for day in (3, 5)]


def test_check_run_costs_splits_shared_scan_duration(warehouse):
    records = [("q1", "t", "A", 1, 6.0, "FAIL")] * 2 + [
        ("q2", "t", "B", 1, 6.0, "PASS")
    ]
    records += [("q3", "t", "A", 2, 4.0, "FAIL"), ("q4", "u", "A", 1, 6.0, "ERROR")]
    columns = "query_id source_location rule_id start_time end_time execution_duration_sec rule_status"
    rows = [
        (*keys, at(day), at(day, seconds), seconds, status, 10)
        for *keys, day, seconds, status in records
    ]
    assert warehouse(check_results=(f"{columns} total_record_count", rows))(
        "check_run_costs"
    ) == [
        ("t", "A", None, 2, 2, 20, 7.0, 4.0, 3.5),
        ("t", "B", None, 1, 0, 10, 3.0, 3.0, None),
        ("u", "A", None, 1, 0, 10, 6.0, 6.0, None),
    ]


def test_distribution_drift(warehouse):
    currencies = {
        1: ["EUR", "EUR", "EUR", None],
        8: ["EUR", "eur"],
        9: [None],
        17: ["EUR"],
    }
    moves = [
        (feb(day), currency) for day, codes in currencies.items() for currency in codes
    ] + [(None, "USD")]
    actual = warehouse(stock_moves=("load_date currency", moves))("distribution_drift")
    assert actual[:2] == [
        ("currency", feb(8), 2, 4, 0.5),
        ("currency", feb(9), 1, 2, 1.0),
    ]
    assert [row[-1] for row in actual[2:]] == [0.0] * 4


def test_null_rate_jumps(warehouse):
    """With 40 rows per day, a day with exactly twice the baseline null rate or under ten nulls is not flagged."""
    null_counts = {1: 5, 8: 10, 9: 21, 20: 0, 21: 9, 29: 40}
    moves = [
        (feb(day), None if i < count else "x")
        for day, count in null_counts.items()
        for i in range(40)
    ]
    actual = warehouse(stock_moves=("load_date memo", moves))("null_rate_jumps")
    assert actual == [("stock_moves", "memo", feb(9), 40, 21, 0.525, 0.25)]


def test_column_profile(warehouse):
    costs = [made_up.NAN, made_up.NAN, made_up.INF, -1.5, 2.0, None]
    moves = list(zip(["", "  ", "\t", "🔧🔧🔧", "🔧🔧🔧", None], costs))
    profiles = {
        row[:2]: row[2:]
        for row in warehouse(stock_moves=("memo unit_cost", moves))("column_profile")
    }
    assert len(profiles) == 8 + 17 + 10 + 4
    assert profiles["stock_moves", "memo"] == (6, 1, 4, 2, 0, 3, None, None)
    assert profiles["stock_moves", "unit_cost"] == (
        6,
        1,
        4,
        None,
        None,
        None,
        -1.5,
        2.0,
    )
    assert profiles["stock_moves", "lotnum"] == (6, 6, 0, 0, None, None, None, None)
    assert profiles["storerooms", "load_date"] == (
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    )


def test_reconcile_with_source(warehouse):
    quantities = [
        "0.005",
        " -1.005 ",
        "0.00499999999999999999999999999999999999999999",
        "1" + "0" * 18,
        "1e3",
        None,
    ]
    lines = [(feb(1), qty, "0" * 40 + "2") for qty in quantities] + [
        (feb(day), "1", None) for day in (2, 3, 4, 5)
    ]
    quantity, amount, one, zero = map(Decimal, ("-1.00", "12.00", "1.00", "0.00"))
    manifests = [
        (1, 2, feb(1), 6, quantity, amount),
        (1, 1, feb(2), 1, one, zero),
        (2, 1, feb(3), 1, one, zero),
        (2, 1, feb(3), 2, zero, zero),
        (3, 1, feb(4), 1, one, Decimal("0.01")),
        (4, 1, feb(5), None, one, None),
        (5, 1, feb(5), 7, zero, one),
        (6, 1, feb(6), 3, None, None),
        (7, 1, feb(7), 0, zero, zero),
        (8, 1, feb(8), 5, None, None),
        (8, 2, None, 5, None, None),
    ]
    run = warehouse(
        purchase_lines=("load_date order_qty unit_price", lines),
        source_manifests=(
            "manifest_id table_name batch_id declared_at load_date row_count quantity_total amount_total",
            [
                (i, "Purchase_Lines", batch_id, at(day), *rest)
                for i, (batch_id, day, *rest) in enumerate(manifests)
            ],
        ),
    )
    assert [row[1:] for row in run("reconcile_with_source")] == [
        (feb(1), 6, 6, quantity, quantity, amount, amount, "MATCH"),
        (feb(2), None, 1, None, one, None, zero, "UNDECLARED"),
        (feb(3), 2, 1, zero, one, zero, zero, "ROWS_DIFFER"),
        (feb(4), 1, 1, one, one, Decimal("0.01"), zero, "TOTALS_DIFFER"),
        (feb(5), None, 1, one, one, None, zero, "MATCH"),
        (feb(6), 3, 0, None, zero, None, zero, "NOT_LOADED"),
        (feb(7), 0, 0, zero, zero, zero, zero, "MATCH"),
    ]


def test_schema_drift(warehouse):
    loads = [
        ("t", 1, [("cut", "int")]),
        (
            "T",
            1,
            [
                (" A ", "INT"),
                ("a", "date"),
                ("b", "date"),
                ("c", None),
                ("k", "string"),
            ],
        ),
        ("t", 2, [("k", "string"), ("b", "date"), ("a", "int")]),
        ("t", 2, None),
        ("t", 5, [("a", "timestamp_ntz"), ("b", "string"), ("c", "int")]),
        ("t", 6, []),
    ]
    checks = [
        ("POSITIVE_CHECK", "a"),
        ("NOT_FUTURE_DATE_CHECK", "B"),
        ("DUPLICATE_CHECK", "k, a"),
    ]
    checks += [
        ("DUPLICATE_CHECK", "k,c"),
        ("RANGE_CHECK", "a"),
        ("CUSTOM_SQL", "k"),
        ("NULL_CHECK", " K"),
    ]
    run = warehouse(
        load_schemas=(
            "schema_id table_name load_date delivered_columns",
            [
                (schema_id, table, feb(day), columns)
                for schema_id, (table, day, columns) in enumerate(loads)
            ],
        ),
        rule_catalog=("rule_id rule_name", {(rule, rule) for rule, _ in checks}),
        check_config=(
            "check_id table_name is_active rule_id column_names",
            [
                (check_id, "T", True, *check)
                for check_id, check in enumerate(checks, start=1)
            ],
        ),
    )
    assert [row[1:] for row in run("schema_drift")] == [
        (feb(5), "a", feb(2), "RETYPED", "int", "timestamp_ntz", [1]),
        (feb(5), "b", feb(2), "RETYPED", "date", "string", []),
        (feb(5), "c", feb(2), "ADDED", None, "int", []),
        (feb(5), "k", feb(2), "DROPPED", "string", None, [3, 7]),
        (feb(6), "a", feb(5), "DROPPED", "timestamp_ntz", None, []),
        (feb(6), "b", feb(5), "DROPPED", "string", None, [2]),
        (feb(6), "c", feb(5), "DROPPED", "int", None, []),
    ]


def test_schema_drift_handles_duplicate_schemas_and_malformed_entries(warehouse):
    # Synthetic column name containing characters that text formats escape.
    special_name = '"],\\ \x00\n備考🔧'
    base_columns = [(special_name, "int"), ("null", "")]
    loads = [
        (1, "t", feb(1), base_columns),
        (2, "t", feb(2), base_columns),
        (3, "t", feb(3), [(special_name, None), (None, "int"), None, ("null", "")]),
        (4, "T", feb(4), [(" NULL", " ")]),
        (5, "t", feb(5), [(" NULL", " ")]),
        (6, "t", feb(7), base_columns),
        (6, "t", feb(8), [None]),
        (7, "t", feb(9), []),
        (8, None, feb(1), base_columns),
        (9, None, feb(2), []),
        (10, "t", None, []),
    ]
    run = warehouse(
        load_schemas=("schema_id table_name load_date delivered_columns", loads * 2)
    )
    assert sorted(row[1:7] for row in run("schema_drift")) == [
        (feb(3), special_name, feb(2), "DROPPED", "int", None),
        (feb(7), special_name, feb(5), "ADDED", None, "int"),
        (feb(8), special_name, feb(7), "DROPPED", "int", None),
        (feb(8), "null", feb(7), "DROPPED", "", None),
    ]


def test_load_diff(warehouse):
    items = [
        ("A", feb(1), None, 99),
        ("A", feb(1), "", 9),
        ("A", feb(1), "", 10),
        ("A", feb(2), "", 10),
    ] * 2
    items += [
        ("A", feb(8), None, -1),
        ("A", feb(9), "Z", -1),
        ("A", feb(9), "a", -1),
        ("a", feb(5), "x", 1),
    ]
    items += [("A", None, "x", 1), (None, feb(1), "x", 1), (None, feb(2), "y", 1)]
    assert warehouse(item_master=("itemnum load_date description msdsnum", items))(
        "load_diff"
    ) == [
        ("A", feb(8), "description", feb(2), "", None, "ERASED"),
        ("A", feb(8), "msdsnum", feb(2), "10", "-1", "CHANGED"),
        ("A", feb(9), "description", feb(8), None, "a", "FILLED"),
    ]


def test_discover_references(warehouse):
    """Of the non-null values, 9/10 match a storeroom ID but only 8/9 match a name. Strings never match numbers."""
    moves = [*[(1, "")] * 8, (2, "1"), (7, None), (None, None)]
    run = warehouse(
        stock_moves=("storeroom_id memo", moves),
        storerooms=("storeroom_id room_name", [(1, ""), (2, ""), (3, None)]),
    )
    assert run("discover_references") == [
        ("stock_moves", "storeroom_id", "storerooms", "storeroom_id", 10, 9, 3, 3, 2),
        ("storerooms", "room_name", "stock_moves", "memo", 2, 2, 1, 2, 1),
    ]
