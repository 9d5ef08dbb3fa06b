"""Small synthetic corpora and shared helpers for the LLM tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerscore.llm.tokenizing import get_tokenizer_path

PIECE_TOKENIZER = "piece_bpe_32k.model"

# Column names the operators use internally, for testing name collisions with input columns.
CLASHING_NAMES = """key row words template tokens start width window item count fingerprint hashes free component
    statistics score scores values gaps candidates kept path features piece length ids sequence_id offset part
    text_hash n_tokens matches licenses position segments dotted.name""".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random lowercase pseudo-words, determined by the seed."""
    rng = random.Random(seed)
    syllables = "ba do fi gu ka le mo nu pa ri so tu ve wi zo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "two words",
    "It's  DON'T we'LL a'b ''s\n\nNext\r\n  end ",
    "a  b  　 c\u0085\nd\x1c e\x00 f\x0b\x0cg",
    "İstanbul ΟΔΟΣ. é ́ ﬁ ß 日本語のテキスト 👩‍👩‍👧 3.14 1,000 ²½",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "z" * 30_000,
    generate_prose(0, 40_000),
]

# Covers null, duplicate and boundary-value ids, plus a fully duplicated row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_prose(1)),
    (None, None),
    (50, generate_prose(2)),
    (50, generate_prose(2)),
    (51, generate_prose(3)),
    (51, generate_prose(4)),
    (-(2**63), generate_prose(5)),
    (2**63 - 1, generate_prose(5)),
]


def documents(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build an (id, text) DataFrame of up to three partitions, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash")))


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that a filter preserved all input columns, and return its (doc_id, text) rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes and all(
        set(row[2:]) == {"clash"} for row in rows
    )
    return [row[:2] for row in rows]


def get_reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    if tokenizer_name == PIECE_TOKENIZER:
        processor = SentencePieceProcessor(
            model_file=get_tokenizer_path(tokenizer_name)
        )
        return [processor.encode(text or "") for text in texts]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
