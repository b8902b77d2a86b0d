"""Edge-case tests for column expressions."""

import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.functions.json_text import decode_json_string, extract_member_values
from tablecheck.functions.ratios import array_median, exact_product, nearest_rank
from tablecheck.operators.audit_log import run_report
from tablecheck.sources.frames import create_local_df
from tests.helpers import create_df, tuples


def test_report_rounds_failure_percentage_half_up(spark):
    midpoints = [f"0.{digits:04}5" for digits in range(10_000)]
    rows = ({"query_id": text, "failure_percentage": float(text)} for text in midpoints)
    report_df = run_report(create_local_df(spark, rows, schemas.AUDIT_RECORD)).select(
        "query_id", "failure_percentage"
    )
    expected = {
        text: float(Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for text in midpoints
    }
    assert dict(tuples(report_df)) == expected


def test_long_json_strings_are_parsed_without_truncation(spark):
    text = 'a "quoted" line\n' * 100_000 + "the end"
    df = create_df(
        spark,
        "message STRING, sample STRING",
        [(json.dumps(text), json.dumps([{"K": text}, {"K": 1}]))],
    )
    parsed_df = df.select(
        decode_json_string(F.col("message")),
        extract_member_values(F.col("sample"), F.lit("K")),
    )
    assert tuples(parsed_df) == [(text, [text, "1"])]


def test_arithmetic_on_large_row_counts_is_exact(spark):
    count = 3_000_000_000_001
    df = create_df(spark, "n BIGINT", [(count,)])
    actual_df = df.select(
        exact_product(F.col("n"), F.col("n")), nearest_rank(F.col("n"), 95)
    )
    assert tuples(actual_df) == [(count * count, -(-count * 95 // 100))]


def test_array_median(spark):
    df = create_df(
        spark,
        "id INT, counts ARRAY<BIGINT>",
        [(0, []), (1, [7]), (2, [9, 1, 2, 5]), (3, [2**62, 2**62])],
    )
    assert tuples(df.select("id", array_median(F.col("counts")))) == [
        (0, None),
        (1, 7),
        (2, 3.5),
        (3, 2**62),
    ]
