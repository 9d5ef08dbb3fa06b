"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from ledgerscore.llm import jobs
from ledgerscore.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from ledgerscore.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    get_physical_plan,
    generate_prose,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. {1} then carries a basket for {3} {4} along the "
    "river, while {5} rests at the gate. How much further did {6} go in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "3", "12", "km", "Alice", "Bob"
)
SHORT_QUESTION = "Which planet has the most rings?"
NUMERIC_QUESTION = "add 12 + 7 + 19 + 4 + 88 + 3 + 61 + 5 now"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, None),
    (5, "two words"),
    (None, generate_prose(77, 30)),
]


def embed_in_prose(text: str) -> str:
    return f"{generate_prose(20, 30)} {text} {generate_prose(21, 30)}"


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_finds_items_verbatim_and_with_consistent_substitutions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", " \n"),
        3: QUESTION_TEMPLATE.format(
            "Zoë", "Omar", "1,250.5", "seven", "miles", "Zoë", "Omar"
        ),
        4: " ".join(ORIGINAL_QUESTION.split()[:14]),
        5: SHORT_QUESTION.lower(),
        6: NUMERIC_QUESTION,
        7: generate_prose(77, 30),
        # Inconsistent substitutions: names change in the second half (11), or two names map to one (12).
        11: QUESTION_TEMPLATE.format("Zoë", "Omar", "4", "9", "miles", "Ines", "Karl"),
        12: " ".join(
            QUESTION_TEMPLATE.format("Zoë", "Zoë", "4", "9", "miles", "", "").split()[
                :15
            ]
        ),
        13: " ".join(ORIGINAL_QUESTION.split()[:9]),
        14: "add 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 now",
    }
    corpus_df = documents(
        spark, [(doc_id, embed_in_prose(text)) for doc_id, text in texts.items()]
    )
    leaks_df = find_leaks(corpus_df, documents(spark, BENCHMARK, "item_id"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )
    assert not re.search(r"Filter .*slice\(", get_physical_plan(leaks_df))
    num_words = len(ORIGINAL_QUESTION.split())
    expected = [
        (1, 1, num_words, 0),
        (2, 1, num_words, 0),
        (3, 1, num_words, 9),
        (4, 1, 14, 0),
        (5, 2, 6, 0),
        (6, 3, 10, 0),
    ]
    actual_df = leaks_df.select(
        "key.doc_id", "item_id", "matched_words", "changed_slots", "first_word"
    )
    assert_same_rows(actual_df, [(*row, 30) for row in [*expected, (7, None, 30, 0)]])


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_finds_items_with_many_substituted_slots(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = {
        1: "Tom has 3 kg, Ann has 5 kg and Bob has 7 kg. How many kg in total?",
        2: "Tom ran 3 km, Ann 5 km, Bob walked 7 km, Eve 9 km. Who won?",
        3: f"What is the mean of {list(range(20))}?",
        4: "Is 5 km longer than 3 miles?",
    }
    texts = {
        1: "Omar has 4 lb, Ines has 6 lb and Karl has 9 lb. How many lb in total?",
        2: "Omar ran 2 miles, Ines 4 miles, Karl walked 6 miles, Zoë 8 miles. Who won?",
        3: f"What is the mean of {list(range(50, 70))}?",
        4: "Is 9 feet longer than 2 yards?",
        11: "Omar has 4 lb, Omar has 6 km and Omar has 9 oz. How many cups in total?",
        12: str(list(range(100, 200))),
        13: f"What is the mean of 71, 72, 73? {generate_prose(5, 9)} {list(range(50, 70))}",
    }
    corpus_df = documents(
        spark, [(doc_id, embed_in_prose(text)) for doc_id, text in texts.items()]
    )
    leaks_df = find_leaks(corpus_df, documents(spark, list(items.items()), "item_id"))
    expected = [
        (1, 1, 18, 1.0, 10),
        (2, 2, 16, 1.0, 12),
        (3, 3, 25, 1.0, 20),
        (4, 4, 7, 1.0, 4),
    ]
    assert_same_rows(
        leaks_df.select(
            "key.doc_id", "item_id", "matched_words", "coverage", "changed_slots"
        ),
        expected,
    )


def test_finds_long_items_with_few_spaces(spark):
    items = {
        1: "下列关于太阳系行星的说法中，哪一项最能解释土星光环的形成原因？",
        2: "太陽系で最も多くの環を持つ惑星はどれですか",
        3: "ดาวเคราะห์ดวงใดมีวงแหวนมากที่สุด",
        4: "Erkläre die Donaudampfschifffahrtsgesellschaft",
        5: "你好",
    }
    texts = {
        **items,
        6: f"問題です{items[2]}答えは土星",
        11: "下列关于太阳系行星的说法中，没有提到月亮。",
        12: "Erkläre die Relativitätstheorie",
    }
    corpus_df = documents(
        spark, [(doc_id, embed_in_prose(text)) for doc_id, text in texts.items()]
    )
    leaks_df = find_leaks(corpus_df, documents(spark, list(items.items()), "item_id"))
    expected = [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0), (6, 2, 1.0)]
    assert_same_rows(leaks_df.select("key.doc_id", "item_id", "coverage"), expected)


def test_checks_edge_case_documents_per_row(spark, as_on_a_cluster):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (51, ORIGINAL_QUESTION),
        (51, ORIGINAL_QUESTION),
        (70, f"{generate_prose(3, 30_000)} {SHORT_QUESTION}"),
    ]
    corpus_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = documents(spark, BENCHMARK, "item_id")
    assert_same_rows(
        assert_columns_untouched(drop_contaminated(corpus_df, benchmark_df), corpus_df),
        EDGE_CASE_ROWS,
    )
    expected = [(doc_id, False, [], 0.0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (doc_id, True, [2 if doc_id == 70 else 1], 1.0, 0)
        for doc_id, _ in contaminated_rows
    ]
    assert_same_rows(flag_contaminated(corpus_df, benchmark_df), expected)


def test_shuffles_only_matching_windows_when_benchmark_exceeds_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch
):
    shuffled_dfs, salted_join = [], skew.salted_join

    def spy_salted_join(df, *args):
        shuffled_dfs.append(df)
        return salted_join(df, *args)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "salted_join", spy_salted_join)
    rows = [
        (0, f"{generate_prose(3, 30_000)} {SHORT_QUESTION}"),
        *((doc_id, embed_in_prose(SHORT_QUESTION)) for doc_id in range(1, 60)),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), documents(spark, BENCHMARK, "item_id")
    )
    assert_same_rows(
        leaks_df.select("key.doc_id", "item_id"), [(doc_id, 2) for doc_id, _ in rows]
    )
    assert [row.words for row in shuffled_dfs[0].collect()] == [
        SHORT_QUESTION.lower().rstrip("?").split()
    ] * 2 * len(rows)
    assert "_salt" in get_physical_plan(leaks_df)


def test_empty_inputs_return_no_leaks(spark):
    assert flag_contaminated(
        documents(spark, []), documents(spark, BENCHMARK, "item_id")
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), documents(spark, [], "item_id")
        ).count()
        == 1
    )


def test_job_matches_brute_force_ngram_search(spark, sample_data, sample_rows):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in pq.read_table(f"{sample_data}/benchmark.parquet").to_pylist()
    }
    doc_ngrams = {doc_id: extract_ngrams(text) for doc_id, text in sample_rows}
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in sorted(item_ngrams)
                if item_ngrams[item_id] & ngrams
            ],
        )
        for doc_id, ngrams in doc_ngrams.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        jobs.contaminated_documents(spark, sample_data).select("doc_id", "item_ids"),
        expected,
    )
