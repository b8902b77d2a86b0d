"""Command-line interface for running a corpus job on a directory of tables and writing its full result."""

import argparse
import inspect
from collections.abc import Sequence

from tablecheck.llm import jobs
from tablecheck.session import build_session
from tablecheck.sources.files import SharedPath

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.url_verdicts,
        jobs.deduplicated_lines,
        jobs.repeated_passages,
        jobs.near_duplicate_classes,
        jobs.benchmark_leaks,
        jobs.token_digests,
        jobs.section_token_counts,
        jobs.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Fail fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if SharedPath(spark, args.out).exists():
        raise SystemExit(f"{args.out} exists already, and nothing is ever overwritten")
    JOBS[args.job](spark, args.data).write.parquet(args.out)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name:24}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        "tablecheck.llm",
        description="Filter, deduplicate, tokenize or search a text corpus on Spark.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--out", required=True, help="new folder to write the result to"
    )
    return parser
