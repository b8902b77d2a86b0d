"""Check configuration errors, Spark error classification, and error summaries for audit records."""

from enum import StrEnum

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException

# PySpark raises PySparkException for recognized errors and Py4JJavaError for all others.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Java exceptions that indicate cluster or storage failures, and SQLSTATE classes for invalid queries or data.
_TRANSIENT_EXCEPTIONS = {
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
    "java.util.concurrent.TimeoutException",
    "org.apache.spark.TaskKilledException",
    "org.apache.spark.shuffle.FetchFailedException",
}
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42")


class ConfigIssue(StrEnum):
    """Reasons a configured check does not run, in evaluation order."""

    INACTIVE = "INACTIVE"
    UNKNOWN_RULE = "UNKNOWN_RULE"
    UNSUPPORTED_TYPE = "UNSUPPORTED_TYPE"
    MISSING_TABLE = "MISSING_TABLE"
    MISSING_COLUMN = "MISSING_COLUMN"
    MISSING_PARAMETER = "MISSING_PARAMETER"
    WRONG_COLUMN_TYPE = "WRONG_COLUMN_TYPE"
    BAD_PATTERN = "BAD_PATTERN"
    BAD_SQL = "BAD_SQL"
    OK = "OK"


class BrokenCheck(ValueError):
    """Raised when a check cannot run as configured."""

    def __init__(self, finding: ConfigIssue, detail: str):
        super().__init__(f"{finding}: {detail}")
        self.finding = finding


def is_transient_error(error: Exception) -> bool:
    """Return whether the error is a cancellation, executor loss or storage failure unrelated to the check."""
    if not isinstance(error, Py4JJavaError):
        return isinstance(error, (OSError, MemoryError, Py4JError))
    causes = _get_java_causes(error)
    if any(_TRANSIENT_EXCEPTIONS & _get_class_names(cause) for cause in causes):
        return True
    # Spark's scheduler reports cancellations, lost executors and fetch failures without a nested cause.
    is_spark_exception = (
        causes[-1].getClass().getName() == "org.apache.spark.SparkException"
    )
    return is_spark_exception and not (causes[-1].getSqlState() or "").startswith(
        _QUERY_ERROR_SQLSTATE_CLASSES
    )


def is_corrupt_file_error(error: Exception) -> bool:
    """Return whether a scan failed on a corrupt file, an error that would recur with any other checks."""
    causes = _get_java_causes(error) if isinstance(error, Py4JJavaError) else []
    return any(
        (cause.getMessage() or "").startswith("[FAILED_READ_FILE") for cause in causes
    )


def summarize_error(error: Exception) -> str:
    """Return a one-line error message without Spark's wrapper exceptions, query plan or stack trace."""
    message = (
        _get_java_causes(error)[-1].toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _get_java_causes(error: Py4JJavaError) -> list:
    causes = [error.java_exception]
    while (cause := causes[-1].getCause()) is not None:
        causes.append(cause)
    return causes


def _get_class_names(throwable) -> set[str]:
    names, java_class = set(), throwable.getClass()
    while java_class is not None:
        names.add(java_class.getName())
        java_class = java_class.getSuperclass()
    return names
