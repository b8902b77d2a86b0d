"""Read and write check suites as JSON documents, one per file, and flatten them to one row per rule."""

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.functions.json_text import parse_json_strict
from tablecheck.model import MIN_LENGTH_CHECK, Check
from tablecheck.sources.config import check_from_settings
from tablecheck.sources.files import SharedPath
from tablecheck.sources.frames import collect_control_rows, create_local_df

log = logging.getLogger(__name__)

# Rejects path traversal and names that Spark would treat as hidden files or glob patterns.
_PLAIN_FILE_NAME = re.compile(r"(?![._])[^/\\:*?\[\]{}]+")


@dataclass(frozen=True)
class SuiteRule:
    """A check and its position in a suite file."""

    file_name: str
    rule_no: int
    is_table_rule: bool
    check: Check


def read_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the ``file_name`` and ``body`` of each file in ``paths``, which may include directories or globs."""
    files_df = spark.read.text(list(paths), wholetext=True)
    documents = [
        (unquote(name), body)
        for name, body in collect_control_rows(
            files_df.select("_metadata.file_name", "value")
        )
    ]
    # Spark returns no row for an empty file, so add one or the file would go unreported.
    file_names = {unquote(path.rpartition("/")[2]) for path in files_df.inputFiles()}
    documents += [(name, "") for name in file_names - {name for name, _ in documents}]
    rows = ({"file_name": name, "body": body} for name, body in documents)
    return create_local_df(spark, rows, "file_name STRING, body STRING")


def write_documents(documents_df: DataFrame, folder: str) -> dict[str, str]:
    """Write each ``body`` to a new file called ``file_name`` in ``folder``, and return the paths by name."""
    paths = {}
    for name, body in collect_control_rows(documents_df.select("file_name", "body")):
        if not _PLAIN_FILE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot be used as a file name")
        paths[name] = f"{folder}/{name}"
        SharedPath(documents_df.sparkSession, paths[name]).create_file(body)
    return paths


def report_unparsable(documents_df: DataFrame) -> list[str]:
    """Log and return the names of the documents that cannot be parsed as a JSON suite."""
    rows = collect_control_rows(
        documents_df.filter(_parse_suite().isNull()).select("file_name")
    )
    names = sorted(name for (name,) in rows)
    for name in names:
        log.warning("Skipping %s: it is not a valid suite document", name)
    return names


def flatten_suites(documents_df: DataFrame) -> DataFrame:
    """Flatten each parsable document to one row per rule, including the suite-level settings.

    ``rule_no`` starts at 1 in each file: column rules in file order, then table rules. Numbers and booleans
    may be quoted. A missing threshold defaults to 0; an unparsable one becomes NaN, which invalidates the check.
    """
    suite = F.col("suite")
    column_rules = F.transform(
        suite["columns"],
        lambda entry: _coalesce_to_empty_array(
            F.transform(
                entry["rules"], lambda rule: _column_rule_struct(entry["column"], rule)
            )
        ),
    )
    rules = F.concat(
        _coalesce_to_empty_array(F.flatten(column_rules)),
        _coalesce_to_empty_array(F.transform(suite["table_rules"], _table_rule_struct)),
    )
    return (
        documents_df.select("file_name", _parse_suite().alias("suite"))
        .select("file_name", "suite", F.posexplode(rules).alias("position", "rule"))
        .select(
            "file_name",
            (F.col("position") + 1).alias("rule_no"),
            suite["family"].alias("family"),
            suite["database"].alias("database_name"),
            suite["schema"].alias("schema_name"),
            suite["table"].alias("table_name"),
            "rule.*",
            suite["SEVERITY"].alias("severity"),
            suite["IS_ACTIVE"].try_cast("boolean").alias("is_active"),
            suite["CREATED_BY"].alias("created_by"),
            suite["CREATED_DATE"].try_cast("timestamp_ntz").alias("create_date"),
        )
    )


def parse_rule_catalog(document_df: DataFrame) -> DataFrame:
    """Parse a catalog document into ``rule_id`` and ``rule_name``, keeping the last entry for duplicate ids."""
    parse_error = F.raise_error(
        F.concat("file_name", F.lit(" is not a valid rule catalog"))
    )
    entries = F.coalesce(
        parse_json_strict(F.col("body"), schemas.CATALOG_FILE), parse_error
    )
    return (
        document_df.select(F.posexplode(entries).alias("position", "entry"))
        .groupBy(F.col("entry.RULE_ID").alias("rule_id"))
        .agg(F.max_by("entry.RULE_TYPE", "position").alias("rule_name"))
    )


def load_json_suite(documents_df: DataFrame, catalog_df: DataFrame) -> list[SuiteRule]:
    """Load the rules of all parsable documents as checks, assigning ids by file name and position.

    Column rules look up their type in the catalog and fall back to the inline type. Table rules
    always use the inline type.
    """
    catalog_type = F.when(~F.col("is_table_rule"), F.col("rule_name"))
    resolved_df = (
        flatten_suites(documents_df)
        .join(catalog_df, "rule_id", "left")
        .withColumn("rule_type", F.coalesce(catalog_type, "inline_type"))
    )
    rules = []
    for check_id, row in enumerate(
        sorted(
            collect_control_rows(resolved_df), key=lambda r: (r.file_name, r.rule_no)
        ),
        start=1,
    ):
        settings = {
            **row.asDict(),
            "check_id": check_id,
            "min_value": _parse_bound(
                row.min_length if row.rule_type == MIN_LENGTH_CHECK else row.min_value
            ),
            "max_value": _parse_bound(row.max_value),
            "key_columns": None if row.key_columns is None else tuple(row.key_columns),
        }
        rules.append(
            SuiteRule(
                row.file_name,
                row.rule_no,
                row.is_table_rule,
                check_from_settings(settings),
            )
        )
    return rules


def _parse_suite() -> Column:
    return parse_json_strict(F.col("body"), f"STRUCT<{schemas.SUITE_FILE}>")


def _coalesce_to_empty_array(rules: Column) -> Column:
    return F.coalesce(rules, F.array())


def _column_rule_struct(column_name: Column, rule: Column) -> Column:
    bounds = [
        rule[bound].alias(bound) for bound in ("min_value", "max_value", "min_length")
    ]
    return _rule_struct(
        rule,
        column_name,
        F.lit(None).cast("array<string>"),
        bounds,
        is_table_rule=False,
    )


def _table_rule_struct(rule: Column) -> Column:
    bounds = [
        F.lit(None).cast("string").alias(bound)
        for bound in ("min_value", "max_value", "min_length")
    ]
    key_columns = F.from_json(rule["columns"], "ARRAY<STRING>")
    return _rule_struct(
        rule,
        F.array_join(key_columns, ",", ""),
        key_columns,
        bounds,
        is_table_rule=True,
    )


def _rule_struct(
    rule: Column,
    column_names: Column,
    key_columns: Column,
    bounds: list[Column],
    is_table_rule: bool,
) -> Column:
    return F.struct(
        F.lit(is_table_rule).alias("is_table_rule"),
        rule["rule_id"].alias("rule_id"),
        rule["rule"].alias("inline_type"),
        column_names.alias("column_names"),
        key_columns.alias("key_columns"),
        *bounds,
        F.coalesce(
            F.coalesce(rule["threshold"], F.lit("0")).try_cast("double"),
            F.lit(math.nan),
        ).alias("threshold"),
    )


def _parse_bound(text: str | None) -> float | None:
    """Parse a bound as an int or float. Non-numeric text becomes NaN, which every rule rejects."""
    if text is None:
        return None
    try:
        return int(text) if text.lstrip("-").isdigit() else float(text)
    except ValueError:
        return math.nan
