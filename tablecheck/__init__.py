"""Rule-driven table validation and load monitoring on Apache Spark."""

from tablecheck.errors import BrokenCheck
from tablecheck.functions.rules import ROW_RULES, RowRule
from tablecheck.model import Check
from tablecheck.plans.measure import RunOptions
from tablecheck.plans.suites import (
    SuiteRun,
    run_checks,
    run_daily_suite,
    run_extended_suite,
    run_installed_suite,
    run_json_suite,
)
from tablecheck.plans.volumes import monitor_volumes
from tablecheck.session import build_session
from tablecheck.sources.config import ControlTables, append_results
from tablecheck.sources.tables import CatalogTables, NamedFrames, ParquetFolder

__all__ = [
    "ROW_RULES",
    "BrokenCheck",
    "CatalogTables",
    "Check",
    "ControlTables",
    "NamedFrames",
    "ParquetFolder",
    "RowRule",
    "RunOptions",
    "SuiteRun",
    "append_results",
    "build_session",
    "monitor_volumes",
    "run_checks",
    "run_daily_suite",
    "run_extended_suite",
    "run_installed_suite",
    "run_json_suite",
]
