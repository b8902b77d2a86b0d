"""Suggest a suite of checks from a table's historical loads.

The first pass profiles every column and generates candidate checks. The second backtests the
candidates on each load date, drops those that fail too often, and sets the remaining thresholds
just above each check's typical failure rate.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tablecheck import model, schemas
from tablecheck.functions.columns import column, is_finite
from tablecheck.functions.rules import TIME_TYPES
from tablecheck.functions.text import readable_date, readable_number, to_format_mask
from tablecheck.model import LOAD_DATE, Check
from tablecheck.operators.ordered import compute_exact_percentiles
from tablecheck.operators.profiling import unpivot_as_strings, value_counts
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.plans.suites import daily_verdicts
from tablecheck.sources.frames import collect_control_rows, create_local_df, union_all
from tablecheck.sources.scratch import stage
from tablecheck.sources.tables import NamedFrames

# Minimum share of a column's values that must match a format, type or code set to suggest it as a rule.
MIN_RULE_COVERAGE = 0.9
# Codes and formats below this share of a column's values are treated as errors.
MIN_CODE_SHARE = 0.02
MAX_CODES = 12
MAX_FORMATS = 3
# Percentage of values trimmed from each tail when computing bounds, before a margin is added.
TAIL_PERCENT = Fraction(5, 2)

# Candidates that fail on more than this share of historical rows are not suggested.
MAX_HISTORICAL_FAILURE_RATE = 0.25

_SEVERITIES = {
    model.DUPLICATE_CHECK: model.HIGH,
    model.NULL_CHECK: "MEDIUM",
    model.REGEX_CHECK: "MEDIUM",
}
_CHARACTER_CLASSES = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}
_MAX_BOUND = 2**63 - 1


@dataclass(frozen=True)
class HistogramSummary:
    """Summary statistics over all bins of one column histogram, such as its string lengths.

    ``common`` holds row counts for bins with at least ``MIN_CODE_SHARE`` of ``total``. For numeric bins,
    ``low`` and ``high`` are the bounds after trimming both tails.
    """

    total: int
    common: Counter
    low: float | None = None
    high: float | None = None


ColumnProfile = Mapping[str, HistogramSummary]


def suggest_checks(tables: Mapping[str, DataFrame], catalog_df: DataFrame) -> DataFrame:
    """Infer check configuration rows from historical loads, using the rule types in ``catalog_df``.

    The result also includes backtest metrics: ``past_fraction`` is the share of historical rows that
    violate the check, which would have failed on ``past_days_failed`` out of ``past_days`` days.
    """
    spark = catalog_df.sparkSession
    rule_ids = dict(
        collect_control_rows(catalog_df.groupBy("rule_name").agg(F.min("rule_id")))
    )
    profiles = _profile_columns(tables)
    candidates = [
        {
            "table_name": name,
            "column_names": field.name,
            "rule_type": rule_type,
            **settings,
        }
        for name, df in tables.items()
        for field in df.schema
        if field.name != LOAD_DATE
        for rule_type, settings in _suggest_column_rules(
            field, profiles[name, field.name]
        )
        if rule_type in rule_ids
    ]
    checks = [
        Check(
            check_id,
            rule_id=rule_ids[candidate["rule_type"]],
            severity=_SEVERITIES.get(candidate["rule_type"], "LOW"),
            created_by="tablecheck",
            **candidate,
        )
        for check_id, candidate in enumerate(candidates, start=1)
    ]
    config_df = create_local_df(
        spark,
        ({**vars(check), "family": "SUGGESTED"} for check in checks),
        schemas.CHECK_CONFIG,
    )
    backtest_df = _calibrate_thresholds(
        daily_verdicts(NamedFrames(spark, tables), checks)
    )
    return (
        config_df.drop("threshold")
        .join(
            backtest_df.filter(F.col("past_fraction") <= MAX_HISTORICAL_FAILURE_RATE),
            "check_id",
        )
        .select(*config_df.columns, "past_fraction", "past_days", "past_days_failed")
    )


def _profile_columns(
    tables: Mapping[str, DataFrame],
) -> dict[tuple[str, str], ColumnProfile]:
    """Profile each column's values, formats, lengths and numeric range. Only summaries reach the driver."""
    text = F.col("text")
    is_repeated = F.col("count") > 1
    number = F.coalesce("number", readable_number(text))
    is_date = F.coalesce("day", readable_date(text)).isNotNull()
    facet_exprs = {
        "is_date": F.when(~F.col("is_null"), is_date),
        "is_unique": ~F.col("is_null") & ~is_repeated,
        "number": F.when(
            is_finite(F.col("number")),
            _round_to_two_significant_digits(F.col("number")),
        ),
        "value": F.when(is_repeated, text),
        "shape": to_format_mask(text),
        "length": F.length(text),
    }
    group_cols = ["table_name", "column_name", "facet"]
    histograms_df = stage(
        union_all(
            value_counts(_truncate_timestamps(df)).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
        .withColumn("number", number)
        .groupBy(
            "table_name",
            "column_name",
            *(expr.alias(name) for name, expr in facet_exprs.items()),
        )
        .agg(F.sum("count").alias("count"))
        .select(
            "table_name",
            "column_name",
            "count",
            unpivot_as_strings(facet_exprs).alias("facet", "level"),
        )
        .filter("level IS NOT NULL")
        .groupBy(*group_cols, "level")
        .agg(F.sum("count").alias("rows"))
    )
    totals_df = histograms_df.groupBy(group_cols).agg(F.sum("rows").alias("total"))
    common_bin = F.when(
        F.col("rows") >= MIN_CODE_SHARE * F.col("total"), F.struct("level", "rows")
    )
    summaries_df = (
        salted_lookup_join(histograms_df, totals_df, group_cols)
        .groupBy(*group_cols, "total")
        .agg(F.collect_list(common_bin))
    )
    numeric_df = histograms_df.filter("facet IN ('number', 'length')").withColumn(
        "size", F.col("level").try_cast("double")
    )
    ranges_df = compute_exact_percentiles(
        numeric_df,
        group_cols,
        "size",
        {"low": TAIL_PERCENT, "high": 100 - TAIL_PERCENT},
        "rows",
    )

    profiles = defaultdict(lambda: defaultdict(lambda: HistogramSummary(0, Counter())))
    summary_rows = collect_control_rows(
        summaries_df.join(ranges_df.drop("value_count"), group_cols, "left")
    )
    for table_name, column_name, facet, total, common_bins, low, high in summary_rows:
        profiles[table_name, column_name][facet] = HistogramSummary(
            total, Counter(dict(sorted(common_bins))), low, high
        )
    return profiles


def _truncate_timestamps(df: DataFrame) -> DataFrame:
    """Cast timestamp columns to dates, since the date rule ignores the time of day."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TIME_TYPES)
    ]
    return df.withColumns({name: column(name).cast("date") for name in timestamp_cols})


def _round_to_two_significant_digits(number: Column) -> Column:
    """Round ``number`` to two significant digits to keep histogram cardinality low."""
    scale = F.pow(10.0, F.floor(F.log10(F.abs(number))) - 1)
    return F.coalesce(F.rint(F.try_divide(number, scale)) * scale, number)


def _suggest_column_rules(
    field: StructField, profile: ColumnProfile
) -> Iterator[tuple[str, dict[str, object]]]:
    """Yield ``(rule_type, settings)`` for each rule that most of the column's values satisfy."""
    non_null_count = profile["is_date"].total
    if not non_null_count:
        return
    yield model.NULL_CHECK, {}
    is_key = (
        isinstance(field.dataType, (IntegralType, StringType))
        and profile["is_unique"].common["true"]
        >= MIN_RULE_COVERAGE * profile["is_unique"].total
    )
    if is_key:
        yield model.DUPLICATE_CHECK, {}
    if profile["is_date"].common["true"] >= MIN_RULE_COVERAGE * non_null_count:
        yield model.NOT_FUTURE_DATE_CHECK, {}
    elif profile["number"].total >= MIN_RULE_COVERAGE * non_null_count:
        # Skip identifiers: they keep increasing, so historical values do not predict their range.
        if not is_key and not field.name.lower().endswith("_id"):
            yield from _suggest_numeric_rules(profile["number"])
    elif isinstance(field.dataType, StringType):
        yield from _suggest_text_rules(profile, non_null_count)


def _suggest_numeric_rules(
    summary: HistogramSummary,
) -> Iterator[tuple[str, dict[str, object]]]:
    low, high = summary.low, summary.high
    if low > 0:
        yield model.POSITIVE_CHECK, {}
    # Use exact bounds for 0/1 flags; add a margin for other numeric columns to allow for variation.
    margin = 0 if (low, high) == (0, 1) else high - low
    lower_bound = max(low - margin, 0 if low >= 0 else -_MAX_BOUND)
    upper_bound = min(high + margin, _MAX_BOUND)
    if lower_bound <= upper_bound:
        yield model.RANGE_CHECK, {
            "min_value": math.floor(lower_bound),
            "max_value": math.ceil(upper_bound),
        }


def _suggest_text_rules(
    profile: ColumnProfile, non_null_count: int
) -> Iterator[tuple[str, dict[str, object]]]:
    yield model.EMPTY_STRING_CHECK, {}
    if codes := _get_dominant_values(profile["value"], non_null_count, MAX_CODES):
        yield model.REGEX_CHECK, {"pattern": "|".join(map(_escape_regex, codes))}
        return
    if format_masks := _get_dominant_values(
        profile["shape"], non_null_count, MAX_FORMATS
    ):
        yield model.REGEX_CHECK, {
            "pattern": "|".join(map(_format_mask_to_regex, format_masks))
        }
    if lengths := _get_dominant_values(profile["length"], non_null_count, 1):
        yield model.EXACT_LENGTH_CHECK, {"min_value": int(lengths[0])}
    else:
        min_length = profile["length"].low
        max_length = profile["length"].high
        yield model.MIN_LENGTH_CHECK, {"min_value": math.ceil(min_length / 2)}
        yield model.MAX_LENGTH_CHECK, {"max_value": math.ceil(max_length * 2)}


def _get_dominant_values(
    summary: HistogramSummary, non_null_count: int, max_values: int
) -> list[str]:
    """Return up to ``max_values`` frequent values, or an empty list if they do not reach ``MIN_RULE_COVERAGE``."""
    top_counts = {
        value: count
        for value, count in summary.common.most_common(max_values)
        if count >= MIN_CODE_SHARE * non_null_count
    }
    return (
        sorted(top_counts)
        if sum(top_counts.values()) >= MIN_RULE_COVERAGE * non_null_count
        else []
    )


def _escape_regex(text: str) -> str:
    return re.sub(r"[\\.^$|?*+()\[\]{}]", r"\\\g<0>", text)


def _format_mask_to_regex(shape: str) -> str:
    runs = (
        (_CHARACTER_CLASSES.get(symbol) or _escape_regex(symbol), len(list(run)))
        for symbol, run in groupby(shape)
    )
    return "".join(
        part if length == 1 else f"{part}{{{length}}}" for part, length in runs
    )


def _calibrate_thresholds(daily_results_df: DataFrame) -> DataFrame:
    """Compute a failure-rate threshold for each check and count the historical days that exceed it.

    The threshold is 1.5 times the median daily failure rate, plus three standard errors at the
    25th-percentile daily row count. Using the median prevents a few bad loads from inflating it.
    """
    median_failure_rate = F.col("usual_fraction")
    standard_error = F.sqrt(
        F.greatest(median_failure_rate, "past_fraction") / F.col("thin_day")
    )
    return (
        daily_results_df.groupBy("check_id")
        .agg(
            (F.sum("failed_record_count") / F.sum("total_record_count")).alias(
                "past_fraction"
            ),
            F.median("failure_percentage").alias("usual_fraction"),
            F.percentile("total_record_count", 0.25).alias("thin_day"),
            F.collect_list("failure_percentage").alias("daily"),
        )
        .withColumn(
            "threshold",
            F.ceil((median_failure_rate * 1.5 + standard_error * 3) * 1000) / 1000,
        )
        .select(
            "check_id",
            "threshold",
            "past_fraction",
            F.size("daily").alias("past_days"),
            F.size(F.filter("daily", lambda rate: rate > F.col("threshold"))).alias(
                "past_days_failed"
            ),
        )
    )
