"""Test the edge cases of each row-level rule on small synthetic datasets."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablecheck import BrokenCheck, Check, model
from tablecheck.functions.rules import format_rule_label
from tablecheck.functions.text import readable_date
from tablecheck.operators import row_checks
from tablecheck.operators.duplicates import find_duplicate_groups, find_duplicate_rows
from tests.helpers import create_df, normalize_and_sort, settings, tuples

NAN = float("nan")
DAY = date(2024, 1, 15)

# Each case is (rule, arguments, column type, passing values, violating values).
CASES = [
    (row_checks.null_check, (), "DOUBLE", [0.0, NAN], [None]),
    (row_checks.range_check, (800, 1000), "BIGINT", [800, 1000, None], [799, 1001]),
    (row_checks.range_check, (None, 2**53), "BIGINT", [-(2**63), 2**53], [2**53 + 1]),
    (
        row_checks.range_check,
        (0, 1),
        "DOUBLE",
        [-0.0, 1.0],
        [NAN, float("inf"), -1e-300],
    ),
    (row_checks.range_check, (0, None), "DOUBLE", [NAN, float("inf")], [float("-inf")]),
    (
        row_checks.range_check,
        (0.05, 1.5),
        "DECIMAL(4,2)",
        [Decimal("0.05")],
        [Decimal("1.51")],
    ),
    (
        row_checks.range_check,
        (1, 10),
        "STRING",
        [" 10 ", "+1.0", None],
        ["10.5", "", "1e0", "5.", "\t5", "5\n"],
    ),
    (row_checks.positive_check, (), "DOUBLE", [1e-300, NAN, None], [0.0, -0.0, -1.0]),
    (
        row_checks.positive_check,
        (),
        "STRING",
        ["0.01", "9" * 400, None],
        ["0", "-0.0", "1,5", "NaN", "٣"],
    ),
    (
        row_checks.min_length_check,
        (4,),
        "STRING",
        ["F60 ", "É500", None],
        ["", "🔧🔧🔧"],
    ),
    (row_checks.max_length_check, (4,), "STRING", ["🔧🔧🔧🔧", "", None], ["D400\n"]),
    (row_checks.exact_length_check, (3,), "BIGINT", [900, -90, None], [1000, -900]),
    (
        row_checks.empty_string_check,
        (),
        "STRING",
        ["\t", "\n", "\xa0", " a", None],
        ["", "  "],
    ),
    (
        row_checks.regex_check,
        ("[A-Z][0-9]",),
        "STRING",
        ["A1", None],
        ["xA1", "A1\n", "É1", ""],
    ),
    (
        row_checks.regex_check,
        ("LOT|NOLOT",),
        "STRING",
        ["LOT", "NOLOT"],
        ["LOTS", "xNOLOT"],
    ),
    (row_checks.regex_check, ("^a$",), "STRING", ["a"], ["a\n"]),
    (row_checks.regex_check, (r"\Qa.#",), "STRING", ["a.#"], ["ab#"]),
    (row_checks.regex_check, (r"\\Q",), "STRING", ["\\Q"], ["Q"]),
    (
        row_checks.regex_check,
        ("(?x) a b # two letters",),
        "STRING",
        ["ab"],
        ["a b", "abc"],
    ),
    (row_checks.regex_check, (r"\p{Lu} #",), "STRING", ["É #"], ["É#", "É #\n"]),
    (
        row_checks.not_future_date_check,
        (DAY,),
        "DATE",
        [DAY, None],
        [date(2024, 1, 16)],
    ),
    (
        row_checks.not_future_date_check,
        (DAY,),
        "TIMESTAMP_NTZ",
        [datetime(2024, 1, 15, 23, 59, 59, 999_999)],
        [datetime(2024, 1, 16)],
    ),
    (
        row_checks.not_future_date_check,
        (DAY,),
        "STRING",
        ["2024-01-15", "2020-02-29", None],
        ["2024-01-16", "2023-02-29", "2024-1-5", "2024-01-05 10:00", ""],
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("rule", "arguments", "data_type", "passing", "violating"), CASES
)
def test_rule_returns_expected_violations(
    spark, ansi, rule, arguments, data_type, passing, violating
):
    df = create_df(
        spark, f"`odd.name` {data_type}", [(value,) for value in passing + violating]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert tuples(rule(df, " ODD.name ", *arguments)) == normalize_and_sort(
            (value,) for value in violating
        )


def test_readable_date_parses_only_valid_calendar_dates(spark):
    def try_parse_date(text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    date_strings = [
        f"{y}-{m:02}-{d:02}"
        for y in (1900, 2000, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    df = create_df(spark, "text STRING", [(text,) for text in date_strings])
    assert tuples(
        df.select("text", readable_date(F.col("text")))
    ) == normalize_and_sort((t, try_parse_date(t)) for t in date_strings)


def test_range_check_detects_nan_when_parquet_statistics_are_in_range(spark, tmp_path):
    pq.write_table(
        pa.table({"cost": [1.0, NAN, 2.0]}),
        tmp_path / "costs.parquet",
        use_dictionary=False,
    )
    assert (
        row_checks.range_check(spark.read.parquet(str(tmp_path)), "cost", 0, 10).count()
        == 1
    )


def test_date_rule_passes_when_run_date_is_null(spark):
    df = create_df(
        spark,
        "due STRING, load_date DATE",
        [("asap", None), ("2999-01-01", None), ("asap", DAY)],
    )
    check = Check(1, model.NOT_FUTURE_DATE_CHECK, column_names="due")
    checks = row_checks.RowChecks([check], df.schema, F.col("load_date"))
    assert tuples(df.filter(checks.any_violated())) == [("asap", DAY)]


def test_standalone_rule_raises_on_wrong_column_type(spark):
    with pytest.raises(BrokenCheck, match="WRONG_COLUMN_TYPE"):
        row_checks.positive_check(create_df(spark, "day DATE", []), "day")


def test_null_keys_appear_in_duplicate_groups_but_not_duplicate_rows(spark):
    df = create_df(
        spark,
        "count STRING",
        [("a",), ("a",), ("a",), (None,), (None,), ("b",), ("A",)],
    )
    assert tuples(find_duplicate_groups(df, ["count"])) == [("a", 3), (None, 2)]
    assert tuples(find_duplicate_rows(df, ["count"])) == [("a",)] * 3


def test_failure_rate_equal_to_threshold_passes(spark):
    schema = "total_record_count BIGINT, failed_record_count BIGINT, threshold DOUBLE"
    verdicts_df = row_checks.add_threshold_verdict(
        create_df(spark, schema, [(0, 0, 0.0), (10, 2, 0.2), (10, 3, 0.2)])
    )
    assert [row[3:] for row in tuples(verdicts_df)] == [
        (0, 0.0, "PASS"),
        (8, 0.2, "PASS"),
        (7, 0.3, "FAIL"),
    ]


@pytest.mark.parametrize(
    ("rule_type", "label"),
    [
        (model.NULL_CHECK, "Qty IS NOT NULL"),
        (model.RANGE_CHECK, "Qty BETWEEN 1 AND NULL"),
        (model.POSITIVE_CHECK, "Qty > 0"),
        (model.NOT_FUTURE_DATE_CHECK, "Qty <= CURRENT_DATE"),
        (model.MIN_LENGTH_CHECK, "LENGTH(Qty) >= 1"),
        (model.MAX_LENGTH_CHECK, "LENGTH(Qty) <= NULL"),
        (model.EXACT_LENGTH_CHECK, "LENGTH(Qty) = 1"),
        (model.EMPTY_STRING_CHECK, "Qty IS EMPTY"),
        (model.REGEX_CHECK, "Qty MATCHES x{2}"),
        (model.DUPLICATE_CHECK, "DUPLICATE CHECK ON (Qty)"),
        (model.CUSTOM_SQL, "CUSTOM SQL"),
        ("CHECKSUM_CHECK", None),
    ],
)
def test_rule_label_shows_configured_values(rule_type, label):
    assert (
        format_rule_label(
            Check(1, rule_type, column_names="Qty", min_value=1, pattern="x{2}")
        )
        == label
    )


def test_suite_supports_hundreds_of_checks(spark):
    df = spark.range(700)
    suite = [
        Check(i, model.RANGE_CHECK, column_names="id", min_value=i) for i in range(600)
    ]
    checks = row_checks.RowChecks(suite, df.schema, F.lit(DAY))
    failed_counts_df = row_checks.check_metrics(df, checks).select(
        "check_id", "failed_record_count"
    )
    assert dict(tuples(failed_counts_df)) == {i: i for i in range(600)}
    assert df.filter(checks.any_violated()).count() == 599
