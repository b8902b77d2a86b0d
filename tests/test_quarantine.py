"""Test repairing and releasing quarantined rows. The malformed codes are synthetic."""

from collections import defaultdict

from pyspark.sql import functions as F

from tablecheck import Check, ParquetFolder, model
from tablecheck.functions.text import tidy_code
from tablecheck.jobs import routing
from tablecheck.jobs.sql import get_job_sql
from tablecheck.jobs.warehouse import Warehouse
from tablecheck.operators.quarantine import Quarantine
from tablecheck.operators.row_checks import RowChecks
from tests import made_up
from tests.helpers import create_df, normalize_and_sort, query, tuples

CHECKS = [
    Check(1, model.REGEX_CHECK, column_names="CODE", pattern="[A-Z]{3}"),
    Check(2, model.POSITIVE_CHECK, column_names="amount"),
    Check(3, model.EMPTY_STRING_CHECK, column_names="lot"),
    Check(4, model.NULL_CHECK, column_names="code"),
]
ROWS = [
    (1, "EUR", 1, " clean "),
    (2, "\t eur\r\n", 1, " not named by a failed check "),
    (3, "usd", 1, "  "),
    (4, "sek", 0, None),
    (5, " ", 1, None),
    (6, "éur", 1, None),
    (7, None, 1, None),
]


def test_release_is_idempotent_and_updates_only_rows_valid_after_repair(
    spark, tmp_path
):
    df = create_df(spark, "id INT, Code STRING, amount INT, lot STRING", ROWS)
    checks = RowChecks(CHECKS, df.schema, F.current_date())
    quarantine = Quarantine(spark, f"{tmp_path}/routed", df.schema)
    quarantine.split(df, checks)
    for _ in range(2):
        outcomes_df = quarantine.release(checks, tidy_code)
        assert tuples(
            outcomes_df.select(
                "id", "failed_check_ids", "repairs.column_name", "failed_after"
            )
        ) == [
            (2, [1], ["code"], []),
            (3, [1, 3], ["code", "lot"], []),
            (4, [1, 2], ["code"], [2]),
            (5, [1], ["code"], [4]),
            (6, [1], ["code"], [1]),
            (7, [4], [], [4]),
        ]
        assert tuples(quarantine.clean()) == [
            ROWS[0],
            (2, "EUR", 1, ROWS[1][3]),
            (3, "USD", 1, None),
        ]
        assert tuples(quarantine.held().drop("failed_check_ids")) == ROWS[3:]
    repairs_df = (
        ParquetFolder(spark, tmp_path).read("routed").select("id", F.inline("repairs"))
    )
    assert tuples(repairs_df) == [
        (2, "code", ROWS[1][1], "EUR"),
        (3, "code", "usd", "USD"),
        (3, "lot", "  ", None),
    ]
    assert len(list(tmp_path.glob("routed/*/route=clean"))) == 1


def test_repair_job_processes_quarantine_written_by_split_job(
    spark, small_dir, tmp_path
):
    routing.quarantine_split(spark, small_dir, out_dir=tmp_path)
    outcomes_df = routing.repair_quarantine(spark, small_dir, out_dir=tmp_path)
    quarantined = query(small_dir, get_job_sql("quarantine_split")).select(
        ["row_id", "failed_check_ids"]
    )
    assert tuples(outcomes_df.select("row_id", "failed_before")) == tuples(quarantined)

    warehouse = Warehouse(spark, small_dir)
    moves_df = warehouse.read("stock_moves")
    quarantine = Quarantine(spark, f"{tmp_path}/routed_moves", moves_df.schema)
    assert (
        0
        < quarantine.held().count()
        == outcomes_df.filter("outcome = 'HELD'").count()
        < quarantined.num_rows
    )
    assert (
        quarantine.clean()
        .filter(warehouse.row_checks("stock_moves").any_violated())
        .isEmpty()
    )
    routed_ids_df = (
        quarantine.clean().select("row_id").union(quarantine.held().select("row_id"))
    )
    assert tuples(routed_ids_df) == tuples(moves_df.select("row_id"))


def test_edge_case_repairs_match_python_and_sql_reference(
    spark, awkward_dir, small_dir, tmp_path
):
    def get_failures_by_row(data_dir) -> dict[int, list[int]]:
        return dict(
            tuples(
                query(data_dir, get_job_sql("quarantine_split")).select(
                    ["row_id", "failed_check_ids"]
                )
            )
        )

    column_by_check_id = dict(
        tuples(
            query(
                awkward_dir,
                "SELECT check_id, lower(trim(column_names)) FROM check_config",
            )
        )
    )
    moves = query(awkward_dir, "FROM stock_moves").to_pylist()
    failed_before = get_failures_by_row(awkward_dir)
    changed_columns = defaultdict(list)
    for move in moves:
        for column in sorted(
            {
                column_by_check_id[check_id]
                for check_id in failed_before.get(move["row_id"], [])
            }
        ):
            if isinstance(old_value := move[column], str):
                move[column] = (
                    old_value.strip(" \t\r\n").encode().upper().decode() or None
                )
                changed_columns[move["row_id"]] += [column] * (
                    move[column] != old_value
                )
    repaired = (" ".join(moves[0]), [tuple(move.values()) for move in moves])
    failed_after = get_failures_by_row(
        made_up.write_tables(small_dir, tmp_path, stock_moves=repaired)
    )
    assert tuples(routing.repair_quarantine(spark, awkward_dir)) == normalize_and_sort(
        (
            row_id,
            check_ids,
            changed_columns[row_id],
            failed_after.get(row_id, []),
            "HELD" if row_id in failed_after else "RELEASED",
        )
        for row_id, check_ids in failed_before.items()
    )


def test_repair_returns_no_rows_for_empty_table(spark, empty_dir):
    assert routing.repair_quarantine(spark, empty_dir).isEmpty()
