"""Tests for secret detection and redaction. All keys and passwords in this module are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, when

from ledgerscore.llm import jobs
from ledgerscore.llm.secret_scan import SecretForest, find_candidates, redact_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")

# (context template, value to insert) pairs.
SECRETS = [
    ('token = "{}"', HEX),
    ("é😀 STRIPE_API_KEY={}\nnext line", random_string(32)),
    ("push it with {} and wait", "ghp_" + random_string(36)),
    ("mysql://root:{}@localhost/shop", random_string(13)),
    ("password: {}", random_string(11)),
    (
        "{}",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(63)}=\n-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    ("reverted in commit {} yesterday", HEX),
    ('api_key = "{}"', "YOUR_TOKEN_HERE"),
    ("password = {}", "settings.get(name)"),
    ('secret: "{}"', "x" * 30),
    ("see {} for more", "build/release2/application_settings"),
]


def test_forest_learns_path_features_from_labeled_findings(spark):
    rows = [
        (doc_id, f'token = "{random_string(20 + doc_id)}"', path)
        for doc_id in range(30)
        for path in ("a.env", "test/a")
    ]
    corpus_df = spark.createDataFrame(
        rows, "doc_id long, text string, file string"
    ).coalesce(1)
    candidates_df = find_candidates(corpus_df, SecretForest(("1",)), path="file")
    label = when(col("doc_id") > 4, col("path") == "a.env")
    model = SecretForest.fit(candidates_df.withColumn("is_secret", label), trees=9)
    predictions_df = (
        find_candidates(corpus_df, model, path="file")
        .select("path", "is_secret")
        .distinct()
    )
    assert_same_rows(predictions_df, [("a.env", True), ("test/a", False)])
    with pytest.raises(ValueError, match="no labelled findings"):
        SecretForest.fit(candidates_df.limit(0))


def test_candidates_are_shuffled_once_by_deterministic_key(spark):
    candidates_df = find_candidates(
        documents(spark, EDGE_CASE_ROWS), SecretForest(("1",))
    )
    assert re.findall(
        r"Exchange hashpartitioning\((.*?)#\w+, \d+\)", get_physical_plan(candidates_df)
    ) == ["route"]


def test_job_finds_every_token_assignment_in_sample_corpus(
    spark, sample_data, sample_rows
):
    pattern = re.compile(r'token = "(\w{40})"', re.IGNORECASE)
    expected = [
        (doc_id, match.start(1), 40)
        for doc_id, text in sample_rows
        for match in pattern.finditer(text)
    ]
    secrets_df = jobs.secret_findings(spark, sample_data).filter("is_secret")
    assert expected
    assert_same_rows(secrets_df.select("doc_id", "start", "length"), expected)
