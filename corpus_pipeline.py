"""Five-stage pipeline that converts raw documents into training tokens. Part of ``tablecheck.llm``."""

from pyspark.sql import DataFrame, SparkSession

from tablecheck.llm import stages

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.delete_shared_lines),
    ("near_duplicates", stages.keep_one_per_class),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter and tokenize the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return stages.run_steps(spark, sf_dir, [step for _, step in STAGES])
