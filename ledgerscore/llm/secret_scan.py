"""Detect credentials in text: regexes find candidates, and a random forest filters out false positives.

Features cover a candidate's length, character transitions, dictionary word coverage, document path and
surrounding words. The forest is trained on labelled findings with MLlib. Its trees are then compiled
to SQL, so scanning and redaction run as built-in per-row expressions.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerscore.functions.columns import aliased
from ledgerscore.llm.documents import text_or_empty
from ledgerscore.sources.scratch import materialize_with_metric

THRESHOLD = 0.5
REDACTION = "[SECRET]"
MAX_EXAMPLES = 100_000
CONTEXT_CHARS = 40

# API key prefixes of well-known services, plus the encoded prefix of a JSON Web Token.
KEY_PREFIXES = "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()

# Context keywords that indicate a credential, a non-sensitive identifier, or a placeholder.
SECRET_WORDS = "auth authorization bearer credential credentials key pass passwd password pwd secret token".split()
PUBLIC_WORDS = """build checksum commit digest etag guid hash id integrity md5 order revision sha sha1 sha256
    uuid""".split()
PLACEHOLDER_WORDS = (
    "demo dummy example fake fixture mock placeholder sample test".split()
)

# Path keywords that indicate configuration files and checksum files.
CONFIG_WORDS = "conf config credentials deploy env prod secrets settings".split()
CHECKSUM_WORDS = "changelog checksums lock manifest sum".split()

# Common words in placeholders and code identifiers.
DICTIONARY = """access account admin api app application build cache change client code config connection data
    default dev dummy enter environ error example factory fake false file function get handler here hidden
    index input insert item key list local login main manager model module name none null number object
    options page pass password path please private project public redacted release remove replace report
    request required response sample secret self server service session settings src string test todo token
    true type undefined user util value version your""".split()

_TOKEN_CHAR_PATTERN = r"[\w+/-]"
_CANDIDATE_PATTERN = "|".join(
    [
        # A private key block, possibly truncated.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\\\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # The password in a URL.
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,128}+(?=@)",
        # A value assigned to a name ending in one of SECRET_WORDS, excluding the "Bearer" scheme itself.
        rf"""(?<=[=:]\s?["']?)(?<=(?i:{"|".join(SECRET_WORDS)})["']?\s?[=:]\s?["']?)"""
        r"""(?!(?i:bearer)\s)[^\s"'`,;]{6,}+""",
        # A long opaque token, optionally dot-separated, that has a digit or a known prefix.
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{20}})(?={'|'.join(KEY_PREFIXES)}|{_TOKEN_CHAR_PATTERN}*?\d)"
        rf"{_TOKEN_CHAR_PATTERN}++(?:\.{_TOKEN_CHAR_PATTERN}{{10,}}+)*+={{0,2}}",
    ]
)


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. Each tree is a SQL expression that votes 0 or 1 on an array named `features`."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        trees: int = 25,
        depth: int = 9,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on rows of (value, before, after, path, is_secret), as returned by `find_candidates`.

        At most `max_examples` rows are sampled by hash. Rows with a null label are ignored, and null texts
        are treated as empty. Raises `ValueError` if there are no labelled rows.
        """
        text_columns = [
            text_or_empty(name).alias(name)
            for name in ("value", "before", "after", "path")
        ]
        labelled = findings.select(
            *text_columns, col("is_secret").cast("double").alias("label")
        ).dropna()
        sampled = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_examples)
        featurized = sampled.select(
            _features(*map(col, sampled.columns[:4])).alias("features"), "label"
        )
        examples, count = materialize_with_metric(featurized, F.count("*"))
        if not count:
            raise ValueError("there are no labelled findings to learn from")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=seed
        )
        forest = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        return cls(
            tuple(
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in forest.trees
            )
        )

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in `features_col`."""
        votes = " + ".join(self.trees)
        return expr(
            f"transform({features_col}, features -> ({votes}) / {len(self.trees)})"
        )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's `toDebugString` output to a SQL expression."""
    match next(lines).strip().rstrip(")").split():
        case ["Predict:", prediction]:
            return str(round(float(prediction)))
        case ["If", "(feature", feature, "<=", threshold]:
            left = _tree_to_sql(lines)
            _ = next(lines)
            right = _tree_to_sql(lines)
            return f"if(features[{feature}] <= {threshold}D, {left}, {right})"
        case unknown:
            raise ValueError(f"unexpected line in a tree: {' '.join(unknown)}")


def find_candidates(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return (doc_id, start, value, before, after, path, score, is_secret) for every candidate in every text.

    `start` is a zero-based offset in code points, and `path` optionally names the document path column.
    Once `is_secret` has been reviewed, the output can be used as training data for `SecretForest.fit`.
    Null and empty texts have no candidates, and a null path is treated as empty. Duplicate rows and null
    ids are scanned normally, and extra columns are ignored.
    """
    scored = _score_candidates(documents, col("doc_id"), forest, path)
    # Generated ids can change on task retry, so partition by a hash and use the id only to distinguish duplicates.
    window_keys = {
        "route": xxhash64("kept", "values"),
        "document": monotonically_increasing_id(),
    }
    candidates = arrays_zip("candidates", "scores")
    df = scored.select("kept", "path", *aliased(window_keys), candidates.alias("all"))
    df = df.select("*", posexplode_outer("all").alias("place", "one")).filter(
        col("place").isNotNull()
    )
    df = df.select(
        "kept",
        "path",
        *window_keys,
        "place",
        "one.candidates.*",
        col("one.scores").alias("score"),
    )
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy(*window_keys).orderBy("place")
    )
    return df.repartition("route").select(
        col("kept").alias("doc_id"),
        (end - F.length("value")).alias("start"),
        *("value", "before", "after", "path", "score"),
        (col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = THRESHOLD,
    redaction: str = REDACTION,
) -> DataFrame:
    """Redact every secret in `text`, keeping all rows and columns. Other text and nulls are unchanged."""
    masked = zip_with(
        "values",
        "scores",
        lambda value, score: when(score < threshold, value).otherwise(redaction),
    )
    segments = zip_with("gaps", masked, lambda gap, value: concat_ws("", gap, value))
    text = when(size("values") > 0, array_join(segments, "")).otherwise(
        col("kept.text")
    )
    scored = _score_candidates(documents, struct("*"), forest, path)
    return scored.select(col("kept").withField("text", text).alias("row")).select(
        "row.*"
    )


def _score_candidates(
    documents: DataFrame, passthrough: Column, forest: SecretForest, path: str | None
) -> DataFrame:
    """Extract each text's candidate `values` and the `gaps` of text around them, and compute candidate `scores`."""

    def add_context(value: Column, index: Column) -> Column:
        gap = get("gaps", index)
        return struct(
            value.alias("value"),
            F.right(gap, lit(CONTEXT_CHARS)).alias("before"),
            F.left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
            F.length(gap).alias("gap"),
        )

    def extract_features(candidate: Column) -> Column:
        return _features(
            candidate.value, candidate.before, candidate.after, col("path")
        )

    path_expr = text_or_empty(col(path).cast("string")) if path else lit("")
    return (
        documents.select(
            passthrough.alias("kept"),
            text_or_empty().alias("text"),
            path_expr.alias("path"),
        )
        .withColumn("values", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0))
        .withColumn("gaps", when(size("values") > 0, split("text", _CANDIDATE_PATTERN)))
        .withColumn("candidates", transform("values", add_context))
        .withColumn("all_features", transform("candidates", extract_features))
        .withColumn("scores", forest.scores("all_features"))
    )


def _features(value: Column, before: Column, after: Column, path: Column) -> Column:
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def has_word(text: Column, words: list[str], suffix: str = "") -> Column:
        normalized = lower(
            regexp_replace(text, r"(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", " ")
        )
        return normalized.rlike(rf"\b(?:{'|'.join(words)})s?\b{suffix}")

    sequential_pattern = "|".join(
        a + b
        for chars in (string.ascii_lowercase, string.digits)
        for a, b in pairwise(chars)
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    line_before = substring_index(before, "\n", -1)
    line_after = substring_index(after, "\n", 1)
    line = concat_ws(" ", line_before, line_after)
    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[_./-]"),
        "code_signs": match_rate(r"[$<>(){}\[\]*]"),
        "class_changes": match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "successors": match_rate(f"(?i){sequential_pattern}"),
        "syllables": match_rate("(?i)[a-z&&[^aeiou]][aeiou]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "known_prefix": value.rlike(f"(?:^|/)(?:-----BEGIN|{'|'.join(KEY_PREFIXES)})"),
        "specimen_path": has_word(path, PLACEHOLDER_WORDS),
        "settings_path": has_word(path, CONFIG_WORDS),
        "checksum_path": has_word(path, CHECKSUM_WORDS),
        "named_secret": has_word(line_before, SECRET_WORDS, suffix="(?: is)? ?$")
        | after.startswith("@"),
        "named_public": has_word(line_before, PUBLIC_WORDS, suffix="(?: is)? ?$"),
        "secret_nearby": has_word(line, SECRET_WORDS),
        "specimen_nearby": has_word(line_before, PLACEHOLDER_WORDS),
    }
    return array(*(feature.cast("double") for feature in features.values()))
