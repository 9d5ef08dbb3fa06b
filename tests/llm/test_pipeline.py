"""End-to-end tests that every corpus pipeline stage is reflected in the packed sequences."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ledgerscore.llm import jobs
from ledgerscore.sources.tables import Table
from tests.llm.corpus import get_reference_token_ids, generate_prose
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_secret_scan import HEX
from tests.test_restarts import stopping

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus_folder(corpus_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_drops_low_quality_duplicate_and_contaminated_documents_and_redacts_secrets(
    spark, tmp_path
):
    # The token is a fake credential.
    clean_docs = {seed: generate_prose(seed) for seed in range(60)} | {
        60: f'{generate_prose(60, 300)} token = "{HEX}"'
    }
    low_quality_docs = {
        seed: generate_low_quality_text(seed) for seed in range(100, 160)
    }
    duplicates_and_leaks = {
        200: generate_prose(1),
        201: generate_prose(2).replace(" ", "  ", 1),
        202: f"{generate_prose(202, 100)} {generate_prose(999, 20)}",
    }
    corpus_dir = write_corpus_folder(
        tmp_path,
        documents=[
            *(clean_docs | low_quality_docs | duplicates_and_leaks).items(),
            (3, generate_prose(3)),
        ],
        labels=[
            *((doc_id, 1) for doc_id in clean_docs | duplicates_and_leaks),
            *((doc_id, 0) for doc_id in low_quality_docs),
        ],
        benchmark=[(1, generate_prose(999, 20))],
    )
    redacted_texts = [text.replace(HEX, "[SECRET]") for text in clean_docs.values()]
    expected = {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(
            clean_docs, get_reference_token_ids(jobs.BYTE_TOKENIZER, redacted_texts)
        )
    }
    with stopping(2, after_commit=True):
        corpus_pipeline.run(spark, corpus_dir, tmp_path / "out")
    packed_df = corpus_pipeline.run(spark, corpus_dir, tmp_path / "out")
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected
    assert len(list(tmp_path.glob("out/*/write=*"))) == len(corpus_pipeline.STAGES)
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert Table(spark, tmp_path / "out" / name).read().dtypes == input_df.dtypes


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_folder(tmp_path)).isEmpty()
