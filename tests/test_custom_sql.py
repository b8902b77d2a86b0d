"""Test that custom SQL checks accept only a single query and leave session state unchanged."""

from datetime import date

import pytest

from tablecheck import BrokenCheck, NamedFrames
from tablecheck.plans.custom_sql import custom_sql_check
from tests.helpers import create_df, tuples

DAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def source(spark):
    spark.range(3).write.saveAsTable("guarded")
    moves_df = create_df(
        spark,
        "id INT, created_by STRING, load_date DATE",
        [(1, "a;", DAY), (2, ":as_of", None)],
    )
    return NamedFrames(spark, {"moves": moves_df})


@pytest.mark.parametrize(
    "text",
    [
        "select id from MOVES where load_date = :as_of",
        "-- drop nothing\nWITH m AS (SELECT * FROM `moves`) SELECT id FROM m WHERE created_by = 'a;';",
        "/* insert */ SELECT id FROM moves WHERE created_by <> ':as_of'; -- the end",
    ],
)
def test_executes_valid_queries(source, text):
    assert tuples(custom_sql_check(source, text, DAY)) == [(1,)]


@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE guarded",
        "INSERT INTO guarded VALUES (9)",
        "WITH n AS (SELECT 9) INSERT INTO guarded SELECT * FROM n",
        "FROM moves INSERT INTO guarded SELECT id",
        "SELECT 1; DROP TABLE guarded",
        "EXECUTE IMMEDIATE 'DROP TABLE guarded'",
        "BEGIN DROP TABLE guarded; END",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1) a JOIN (SELECT 2",
        "SELECT * FROM absent",
        "SELECT :other",
        "",
    ],
)
def test_rejects_commands_and_invalid_sql_without_side_effects(spark, source, text):
    with pytest.raises(BrokenCheck, match="BAD_SQL"):
        custom_sql_check(source, text, DAY)
    assert spark.table("guarded").count() == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert not spark.catalog.tableExists("moves")


def test_rejects_single_word_command_matching_column_name(spark, source):
    create_df(spark, "reset INT", []).createTempView("query")
    with pytest.raises(BrokenCheck, match="BAD_SQL"):
        custom_sql_check(source, "RESET", DAY)
    spark.catalog.dropTempView("query")


def test_temp_view_with_same_name_is_ignored_and_preserved(spark, source):
    spark.sql("CREATE TEMPORARY VIEW moves AS SELECT 7 AS id")
    for _ in range(2):
        violations_df = custom_sql_check(source, "SELECT id FROM moves", DAY)
        assert tuples(spark.table("moves")) == [(7,)]
        assert tuples(violations_df) == [(1,), (2,)]
    spark.catalog.dropTempView("moves")


def test_cached_target_stays_cached(spark):
    df = spark.range(5).cache()
    assert (
        custom_sql_check(
            NamedFrames(spark, {"ids": df}), "SELECT * FROM ids", DAY
        ).count()
        == 5
    )
    assert df.storageLevel.useMemory
    df.unpersist()
