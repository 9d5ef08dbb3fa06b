"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return documents; the last returns the position of each document chunk in the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.llm import jobs
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.scratch import short_lived_scratch
from ledgerscore.sources.tables import Table, resolve_output_folder

STAGES = [
    ("quality_classifier", jobs.filter_by_quality),
    ("simhash_near_dedup", jobs.remove_near_duplicates),
    ("benchmark_decontamination", jobs.remove_contaminated),
    ("secret_scan", jobs.redact_secrets),
    ("best_fit_packing", jobs.plan_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet for the next stage.

    If `output_dir` is set, each output is persisted there as a table named after its stage, and an
    interrupted run resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_folder}/{name}")
        if not stage_table.has_version(0):
            with short_lived_scratch(spark):
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
