"""End-to-end JSON suite tests, from files on disk to audit records. All documents, valid or not, are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from tablecheck import NamedFrames, run_json_suite
from tablecheck.jobs.configuration import merge_json_checks
from tablecheck.sources import suite_files
from tests import made_up
from tests.helpers import create_df, tuples

CATALOG = [
    {"RULE_ID": "R1", "RULE_TYPE": "RANGE_CHECK"},
    {"RULE_ID": "R2", "RULE_TYPE": "RANGE_CHECK"},
    {"RULE_ID": "R1", "RULE_TYPE": "NULL_CHECK"},
]

SUITE = {
    "database": "DW",
    "table": "Parts",
    "table_rules": [
        {
            "rule_id": "R1",
            "rule": "DUPLICATE_CHECK",
            "columns": ["CODE", "cost"],
            "threshold": 0.1,
        },
        {"rule": "DUPLICATE_CHECK", "columns": []},
        {"rule": "NULL_CHECK", "columns": ["code"]},
    ],
    "columns": [
        {"column": "code"},
        {
            "column": "COST",
            "rules": [
                {"rule_id": "R1", "rule": "RANGE_CHECK", "Threshold": 1},
                {"rule_id": "R2", "min_value": 0.5, "max_value": 2, "threshold": 0.7},
                {"rule_id": "R2", "min_value": "low"},
                {"rule_id": "R7"},
            ],
        },
        {
            "column": "code",
            "rules": [{"rule": "MIN_LENGTH_CHECK", "min_length": 2, "min_value": 9}],
        },
    ],
    "SEVERITY": "LOW",
    "severity": "HIGH",
    "IS_ACTIVE": False,
    "CREATED_BY": "tester",
}

MALFORMED_DOCUMENTS = {
    "cut.json": json.dumps(SUITE)[:-40],
    "trailing.json": json.dumps(SUITE) + "}",
    "list.json": "[]",
    "empty.json": "",
}


@pytest.fixture
def source(spark):
    parts_df = create_df(
        spark, "code STRING, cost DOUBLE", [("ab", 0.25), ("ab", 0.25), ("c", None)]
    )
    return NamedFrames(spark, {"parts": parts_df})


def write_suite_files(spark, folder, documents):
    return suite_files.write_documents(
        create_df(spark, "file_name STRING, body STRING", documents.items()),
        str(folder),
    )


def test_runs_suite_from_json_files(spark, source, tmp_path, caplog):
    name = "parts + 100% ü.json"
    paths = write_suite_files(
        spark,
        tmp_path,
        {
            name: json.dumps(SUITE, indent=2),
            "rules.json": json.dumps(CATALOG),
            **MALFORMED_DOCUMENTS,
        },
    )
    catalog_path = paths.pop("rules.json")
    records = run_json_suite(source, list(paths.values()), catalog_path).records

    assert tuples(
        records.select(
            "rule_no", "rule_expression", "failed_record_count", "rule_status"
        )
    ) == [
        (1, "COST IS NOT NULL", 1, "FAIL"),
        (2, "COST BETWEEN 0.5 AND 2", 2, "PASS"),
        (3, "COST BETWEEN nan AND NULL", 0, "ERROR"),
        (5, "LENGTH(code) >= 2", 1, "FAIL"),
        (6, "DUPLICATE CHECK ON (CODE, cost)", 1, "FAIL"),
        (7, "DUPLICATE CHECK ON ()", 0, "ERROR"),
    ]
    inherited_columns = [
        "file_name",
        "source_location",
        "severity",
        "is_active",
        "executed_by",
        "execution_mode",
    ]
    assert tuples(records.select(inherited_columns).distinct()) == [
        (name, "DW.Parts", "LOW", False, "tester", "SPARK")
    ]
    assert json.loads(records.filter("rule_no = 6").first().error_message) == {
        "reason": "DUPLICATE_THRESHOLD_BREACH",
        "columns_checked": ["CODE", "cost"],
        "duplicate_groups": 1,
        "total_count": 3,
        "failure_percentage": 0.3333,
        "threshold_allowed": 0.1,
    }
    for malformed_file in MALFORMED_DOCUMENTS:
        assert f"Skipping {malformed_file}" in caplog.text


def test_uses_inline_rule_names_without_catalog(spark, source, tmp_path):
    write_suite_files(spark, tmp_path, {"parts.json": json.dumps(SUITE)})
    records = run_json_suite(source, [str(tmp_path)]).records
    column_rules = records.filter("rule_no < 6").select("rule_no", "rule_type")
    assert tuples(column_rules) == [(1, "RANGE_CHECK"), (5, "MIN_LENGTH_CHECK")]


def test_wrong_setting_type_does_not_affect_other_rules(
    spark, source, small_dir, tmp_path
):
    thresholds = ["0.5", "a lot", {"at": 1}, None]
    rules = [
        {"rule_id": f"R{n}", "rule": "NULL_CHECK", "threshold": value}
        for n, value in enumerate(thresholds)
    ]
    duplicate_rules = [
        {"rule": "DUPLICATE_CHECK", "columns": key, "threshold": "1"}
        for key in (["code"], "code")
    ]
    suite = {
        "table": "parts",
        "columns": [{"column": "cost", "rules": rules}],
        "table_rules": duplicate_rules,
    }
    documents = {"parts.json": json.dumps(suite | {"IS_ACTIVE": "true"})}

    records = run_json_suite(
        source, list(write_suite_files(spark, tmp_path, documents).values())
    ).records
    statuses = ["PASS", "ERROR", "ERROR", "FAIL", "PASS", "ERROR"]
    assert tuples(records.filter("is_active").select("rule_no", "rule_status")) == list(
        enumerate(statuses, start=1)
    )

    folder = made_up.write_tables(
        small_dir, tmp_path, suite_files=("file_name body", documents.items())
    )
    inserted_df = (
        merge_json_checks(spark, folder)
        .filter("change_type = 'INSERTED'")
        .select("rule_id", "threshold")
    )
    assert tuples(inserted_df) == [
        ("R0", 0.5),
        ("R1", "NaN"),
        ("R2", "NaN"),
        ("R3", 0),
        (None, 1),
        (None, 1),
    ]


def test_malformed_catalog_raises(spark, source, tmp_path):
    paths = write_suite_files(
        spark, tmp_path, {"parts.json": json.dumps(SUITE), "rules.json": "[{"}
    )
    with pytest.raises(PySparkException, match="not a valid rule catalog"):
        run_json_suite(source, [paths["parts.json"]], paths["rules.json"])


@pytest.mark.parametrize("name", ["../outside.json", "_hidden.json", "*.json"])
def test_write_documents_rejects_unsafe_file_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="file name"):
        write_suite_files(spark, tmp_path, {name: "{}"})
