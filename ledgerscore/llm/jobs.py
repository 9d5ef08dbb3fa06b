"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, source, n_chars), `labels` (doc_id, quality) and
`benchmark` (item_id, text). Tokenizers are loaded from the directory specified by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, when

from ledgerscore.llm import (
    decontamination,
    licenses,
    packing,
    quality,
    secret_scan,
    simhash,
    token_files,
)
from ledgerscore.llm.secret_examples import starter_findings
from ledgerscore.llm.token_counts import count_tokens
from ledgerscore.llm.tokenizing import get_tokenizer_path
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1_024
CONTEXT_TOKENS = 2_048


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with altered numbers, names or units."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return plan_sequences(spark, _read_documents(spark, data_dir), data_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential with the classifier's prediction. Values appear only as SHA-256 digests."""
    candidates = secret_scan.find_candidates(
        _read_documents(spark, data_dir), _fit_secret_forest(spark), path="source"
    )
    return candidates.select(
        "doc_id",
        "start",
        length("value").cast("long").alias("length"),
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document with a checksum of its ids."""
    path = output_dir or new_scratch_path(spark)
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        path,
        END_ID,
    )
    return _replace_ids_with_checksum(token_files.read_token_files(spark, path))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license notices."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels for evaluation."""
    features = quality.describe(_read_documents(spark, data_dir))
    scores = quality.score(features, _fit_quality_model(features, data_dir))
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def filter_by_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the documents that the quality classifier accepts."""
    return quality.keep_good(
        documents, _fit_quality_model(quality.describe(documents), data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate the documents, keeping one per near-duplicate group."""
    return simhash.drop_near_duplicates(documents)


def remove_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Redact credentials in the documents and update `n_chars` to match."""
    redacted = secret_scan.redact_secrets(
        documents, _fit_secret_forest(spark), path="source"
    )
    has_redaction = col("text").contains(secret_scan.REDACTION)
    return redacted.withColumn(
        "n_chars", when(has_redaction, length("text")).otherwise(col("n_chars"))
    )


def plan_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pack the documents into training sequences, returning each chunk's position and a checksum of its ids."""
    chunks = packing.chunk_documents(
        documents, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_chunks(_replace_ids_with_checksum(chunks), SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _fit_quality_model(features: DataFrame, data_dir: str) -> quality.QualityModel:
    return quality.fit(
        features,
        read_table(features.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def _fit_secret_forest(spark: SparkSession) -> secret_scan.SecretForest:
    return secret_scan.SecretForest.fit(starter_findings(spark))
