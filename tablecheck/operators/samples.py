"""Sample check violations without an additional full table scan."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import merge_group
from tablecheck.functions.json_text import row_json
from tablecheck.model import SAMPLE_SIZE
from tablecheck.operators.ordered import get_first_n_per_key
from tablecheck.operators.row_checks import RowChecks, check_metrics, matching_ids

# The low bits of monotonically_increasing_id hold the row index within the partition.
_ROW_INDEX_MASK = 2**33 - 1


def sample_violations(
    df: DataFrame,
    conditions: Mapping[int, Column],
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    upper_keys: bool = False,
) -> DataFrame:
    """Return the first ``SAMPLE_SIZE`` violations per check and group, deterministically and in one scan.

    ``conditions`` maps check IDs to violation conditions. Rows are ordered by the unique key
    ``order_by`` if given, otherwise by their JSON representation. Columns: ``check_id``,
    ``group_by``, ``sample_no``, ``order_by`` and ``row_json``.
    """
    json_col = row_json(df.columns, upper_keys)
    violations_df = df.withColumn("_check_id", F.explode(matching_ids(conditions)))
    samples_df = get_first_n_per_key(
        violations_df,
        ["_check_id", *group_by],
        order_by or [json_col],
        SAMPLE_SIZE,
        "_sample_no",
    )
    return samples_df.select(
        "_check_id", *group_by, "_sample_no", *order_by, json_col
    ).toDF("check_id", *group_by, "sample_no", *order_by, "row_json")


def source_file_id(df: DataFrame) -> Column:
    """Return a hash of each row's source file path, or 0 if ``df`` is not read directly from files.

    Filtering on this column lets Spark prune all other files without opening them.
    """
    try:
        return F.xxhash64(df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return F.lit(0).cast("long")


def locate_violations(df: DataFrame, checks: RowChecks) -> DataFrame:
    """Return each check's total and failed row counts and the fewest ``files`` needed for a full sample.

    The scan reads only the checked columns. Sampling needs all columns and can then be limited to those
    files. Checks with frequent violations all select the same file. Empty input gives an empty result.
    """
    failed_count = F.col("failed_record_count")
    check_window = Window.partitionBy("check_id").orderBy(
        F.least(failed_count, F.lit(SAMPLE_SIZE)).desc(), "file"
    )
    prior_failures = F.sum(failed_count).over(check_window) - failed_count
    return (
        check_metrics(df, checks, [source_file_id(df).alias("file")])
        .withColumn(
            "needed_file",
            F.when((failed_count > 0) & (prior_failures < SAMPLE_SIZE), F.col("file")),
        )
        .groupBy("check_id")
        .agg(
            F.sum("total_record_count").alias("total_record_count"),
            F.sum(failed_count).alias("failed_record_count"),
            F.collect_list("needed_file").alias("files"),
        )
    )


def sum_with_examples(
    df: DataFrame, weight: Column, example: Column
) -> tuple[int, list]:
    """Return the sum of ``weight`` and up to ``SAMPLE_SIZE`` values of ``example``, evaluating ``df`` once.

    Examples come only from the first rows of each partition and are truncated at each merge step.
    """
    is_candidate = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) < SAMPLE_SIZE
    )
    partial_results = (
        df.select(
            merge_group(),
            weight.alias("weight"),
            F.when(is_candidate, example).alias("example"),
        )
        .groupBy("merge_group")
        .agg(
            F.sum("weight"),
            F.slice(F.sort_array(F.collect_list("example")), 1, SAMPLE_SIZE),
        )
        .collect()
    )
    examples = sorted(
        example
        for _, _, group_examples in partial_results
        for example in group_examples
    )
    return sum(subtotal for _, subtotal, _ in partial_results), examples[:SAMPLE_SIZE]
