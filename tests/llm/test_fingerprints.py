"""Tests for prefix hashes against direct polynomial evaluation and character-by-character comparison."""

import random
from os.path import commonprefix

from pyspark.sql.functions import lit

from ledgerscore.llm.fingerprints import (
    MODULI_AND_BASES,
    longest_common_extension,
    compare_texts,
    fingerprint,
    span_fingerprint,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


def compute_horner_fingerprint(text: str | None) -> str:
    components = [len(text or "")]
    for modulus, base in MODULI_AND_BASES:
        hash_value = 0
        for character in reversed(text or ""):
            hash_value = (hash_value * base + ord(character) + 1) % modulus
        components.append(hash_value)
    return "".join(f"{component:08x}" for component in components)


def test_fingerprints_are_independent_of_batch_position(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, chr(0x10FFFF) * 9_000),
        (61, "a" * 4_095),
        (62, "\x00"),
    ]
    actual_df = documents(spark, rows).select("doc_id", fingerprint("text"))
    assert_same_rows(
        actual_df, [(doc_id, compute_horner_fingerprint(text)) for doc_id, text in rows]
    )


def test_span_fingerprints_and_common_extensions_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaaaa😀", k=rng.randrange(60))) for _ in range(40)
    ] + [None]
    offsets = [*range(-1, 65), None]
    rows = [
        (rng.choice(texts), rng.choice(offsets), rng.choice(texts), rng.choice(offsets))
        for _ in range(400)
    ]
    actual_df = spark.createDataFrame(rows, "a string, i int, b string, j int").select(
        "*",
        span_fingerprint("a", "i", "j"),
        longest_common_extension("a", "i", "b", "j"),
    )
    for a, i, b, j, span_hash, extension in actual_df.coalesce(1).collect():
        a = a or ""
        b = b or ""
        i = max(i or 0, 0)
        j = max(j or 0, 0)
        assert span_hash == compute_horner_fingerprint(a[i : i + j])
        assert extension == len(commonprefix([a[i:], b[j:]]))


def test_compare_texts_locates_changed_span(spark):
    long_text = generate_prose(1, 5_000)
    cases = {
        (None, ""): (0, 0, 1.0),
        ("same", "same"): (4, 0, 1.0),
        ("abcd", None): (0, 0, 0.0),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("héllo you", "héllo, you"): (5, 4, 0.9),
        (long_text, f"{long_text[:9_000]}#{long_text[9_001:]}"): (
            9_000,
            len(long_text) - 9_001,
            1 - 1 / len(long_text),
        ),
    }
    actual_df = spark.createDataFrame(list(cases), "a string, b string").select(
        compare_texts("a", "b").alias("both")
    )
    expected = [
        (compute_horner_fingerprint(a), compute_horner_fingerprint(b), *result)
        for (a, b), result in cases.items()
    ]
    assert_same_rows(actual_df.select("both.*"), expected)


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        not documents(spark, []).select(compare_texts("text", lit("other"))).collect()
    )
