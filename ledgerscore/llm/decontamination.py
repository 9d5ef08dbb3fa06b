"""Detect benchmark items in documents, including copies with altered numbers, names or units.

Each text has two representations: its lowercase words, and a template in which numbers, names and units
are replaced by typed placeholders. N-grams of both are hashed and joined to the benchmark's n-grams.
Matches at the same offset between document and item form an alignment. A template alignment counts only
if its slots are filled consistently: where the item repeats a value, the document must repeat its own,
and distinct names must remain distinct. Placeholder-only n-grams would match any list of numbers, so
they can extend an existing alignment but cannot seed one.

A bounded-size Bloom filter first discards nearly all n-grams that are absent from the benchmark, so only
likely matches are shuffled even when the benchmark is too large to broadcast. The implementation uses
only built-in Spark SQL functions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    explode,
    flatten,
    forall,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerscore.functions.columns import pushdown_barrier
from ledgerscore.llm.documents import document_key, keyed_rows, text_or_empty
from ledgerscore.operators.skew import Lookup, broadcast_if_small
from ledgerscore.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
_AS_WORDS, _AS_TEMPLATE = 0, 1

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()

# Units of length, mass, volume, time, money and proportion. Nouns with a regular "s" plural come first.
_UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram
    gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon second minute
    hour day week month year cent dollar euro degree""".split()
UNIT_WORDS = [
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    *"mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml l yen percent % $ € £ ¥".split(),
]

# Words that commonly start a sentence or question, and so are not treated as names when capitalized.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can did do does each every find for
    from given he her his how i if in is it its let of on she so suppose that the their then there these they
    this to was we were what when where which while who why will with you""".split()

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{312F}\x{31A0}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)

# A run of letters, or one letter of an unspaced script. Listing a-z first skips the range checks for most letters.
_WORD_PATTERN = rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]*+|\p{{L}}\p{{M}}*+"

# A word, a number including its separators, or a currency or percent sign adjacent to a digit.
_TOKEN_PATTERN = (
    _WORD_PATTERN
    + r"|\p{Nd}++(?:[.,]\p{Nd}++)*+|\p{Sc}(?=\p{Nd})|[%\p{Sc}](?<=\p{Nd}.)"
)

# Sized for tables with two or three numbers per row, which take about 100 MB to broadcast at this limit.
_MAX_BROADCAST_ROWS = 2_000_000

# The Bloom filter has at most 2^21 64-bit blocks. With ten million n-grams, its false positive rate is about 1%.
_FILTER_BLOCK_BITS = 21
_FILTER_BITS_PER_WINDOW = 4


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover `enough_words` of the item's words, or the fraction `enough_share` of
    a short item. An item shorter than `window` is matched as a whole. An item shorter than
    `least_item_words` must match verbatim, and is skipped unless its words total at least
    `least_item_characters`, because it could match by chance. In unspaced scripts each letter is
    tokenized as a word, but `letters_per_word` letters count as one word toward `enough_words`.

    A template alignment needs at least `least_fixed_words` non-slot words, which excludes plain lists of values.
    """

    window: int = 8
    least_item_words: int = 5
    enough_words: int = 13
    enough_share: float = 0.8
    least_consistency: float = 0.6
    least_fixed_words: int = 3
    least_item_characters: int = 20
    letters_per_word: int = 2


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per distinct document and `benchmark` item (item_id, text) that it contains.

    Each row has the document `key`, the `item_id`, the number of item words matched (`matched_words`),
    their fraction of the item (`coverage`), the zero-based position of the first matching document word
    (`first_word`), and `changed_slots`, which is positive if the item's values were altered.

    Null texts never match, null ids are treated like any other id, and duplicate rows in either table
    count once. The benchmark is broadcast only if it is small enough.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = _with_words_and_template(
        items.withColumn("item", xxhash64(to_json(struct("item_id", "text"))))
    )
    has_min_words = size("words") >= rules.least_item_words
    has_min_chars = length(array_join("words", "")) >= rules.least_item_characters
    item_lookup = Lookup.of(items.filter(has_min_words | has_min_chars))
    ngram_width = least(size("words"), lit(rules.window))
    widths = item_lookup.rows.agg(collect_set(ngram_width)).first()[0] or [rules.window]
    item_ngrams = _ngram_windows(
        item_lookup.rows.withColumn("width", ngram_width), rules.window
    )
    item_ngrams = item_ngrams.filter(has_min_words | (col("reading") == _AS_WORDS))

    texts = documents.select(document_key(), text_or_empty().alias("text"))
    hits = _match_windows(texts, item_ngrams, widths, rules.window)
    alignments = _with_slots(
        item_lookup.joined_to(_alignments(hits), ["item"], spread_by="key")
    )
    is_informative = (col("reading") == _AS_WORDS) | (
        size("aligned") - size("slots") >= rules.least_fixed_words
    )
    valid_alignments = alignments.filter(
        is_informative & (_slot_consistency(col("slots")) >= rules.least_consistency)
    )

    def count_distinct_positions(entries: Column) -> Column:
        return size(array_distinct(flatten(collect_set(entries["place"]))))

    changed_slots = F.filter("slots", lambda slot: slot.word != slot.original)
    unspaced_letters = F.filter(
        "aligned", lambda entry: entry.word.rlike(f"^[{_UNSPACED_SCRIPT_RANGES}]")
    )
    leaks = valid_alignments.groupBy(
        "key", "item", "item_id", size("words").alias("item_words")
    ).agg(
        count_distinct_positions(col("aligned")).alias("matched_words"),
        count_distinct_positions(unspaced_letters).alias("letters"),
        F.min(col("shift") + array_min("aligned.place")).alias("first_word"),
        count_distinct_positions(changed_slots).alias("changed_slots"),
    )
    coverage = (col("matched_words") / col("item_words")).alias("coverage")
    effective_word_count = (
        col("matched_words") - col("letters") + col("letters") / rules.letters_per_word
    )
    is_leak = (effective_word_count >= rules.enough_words) | (
        coverage >= rules.enough_share
    )
    return leaks.filter(is_leak).select(
        "key", "item_id", "matched_words", coverage, "first_word", "changed_slots"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return (doc_id, contaminated, item_ids, coverage, changed_slots) for every row, including duplicates.

    `coverage` and `changed_slots` are the maximum over the matched items, or 0 for a clean document.
    Extra columns are ignored. If the benchmark is empty, every document is clean.
    """
    leaks_by_document = (
        find_leaks(documents, benchmark, rules)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return (
        documents.select(document_key())
        .join(leaks_by_document, "key", "left")
        .select(
            "key.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("coverage").alias("coverage"),
            zeroifnull("changed_slots").alias("changed_slots"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = find_leaks(documents, benchmark, rules).select("key").distinct()
    contaminated_keys = broadcast_if_small(contaminated_keys, _MAX_BROADCAST_ROWS)
    return (
        keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _with_words_and_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with two arrays of equal length: its lowercase `words` and its `template`."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_name = (
            (raw_word != word)
            & ~word.isin(SENTENCE_OPENERS)
            & raw_word.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        # The range check short-circuits the regex for words in Latin letters.
        is_numeral = ~F.ascii(word).between(ord("a"), ord("ÿ")) & word.rlike(r"^\p{Nd}")
        return (
            when(is_numeral | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn("written", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("written", lambda raw_word: lower(raw_word)))
        .withColumn("template", zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def _ngram_windows(tokenized: DataFrame, max_width: int) -> DataFrame:
    """Explode both representations into n-grams of `width` tokens, each with its `start` and hash (`window`)."""
    last_start = size("tokens") - col("width")
    tokens = (
        when(i < col("width"), get("tokens", col("start") + i))
        for i in range(max_width)
    )
    return (
        tokenized.select(
            "*", posexplode(array("words", "template")).alias("reading", "tokens")
        )
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("window", xxhash64("reading", *tokens))
    )


def _window_tokens(tokens_col: str) -> Column:
    return F.slice(tokens_col, col("start") + 1, col("width"))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _match_windows(
    texts: DataFrame, item_ngrams: DataFrame, widths: list[int], max_width: int
) -> DataFrame:
    """Return the document n-grams that also occur in an item, with the matching `item` and `item_start`.

    Placeholder-only n-grams are matched in a second pass, restricted to the documents and offsets where
    another n-gram of the same item already matched.
    """

    def find_candidates(df: DataFrame, index: Lookup) -> DataFrame:
        tokenized = _with_words_and_template(df).withColumn(
            "width", explode(lit(widths))
        )
        return _apply_bloom_filter(_ngram_windows(tokenized, max_width), index.rows)

    is_all_slots = forall(_window_tokens("tokens"), _is_placeholder)
    index_cols = "window", "item", col("start").alias("item_start")
    seed_index, slot_index = (
        Lookup.of(item_ngrams.filter(cond).select(*index_cols))
        for cond in (~is_all_slots, is_all_slots)
    )
    hits = seed_index.joined_to(
        find_candidates(texts, seed_index), ["window"], spread_by="key"
    )
    if slot_index.rows.isEmpty():
        return hits
    hits = materialize(hits)
    shift = (col("start") - col("item_start")).alias("shift")
    seeds = (
        hits.filter(col("reading") == _AS_TEMPLATE)
        .select("key", "item", shift)
        .distinct()
    )
    probes = slot_index.joined_to(seeds, ["item"], spread_by="key")
    probes = materialize(
        probes.withColumn("start", col("shift") + col("item_start")).drop("shift")
    )
    seed_texts = texts.join(
        broadcast_if_small(probes.select("key").distinct(), _MAX_BROADCAST_ROWS),
        "key",
        "left_semi",
    )
    return _extend_hits(
        hits,
        find_candidates(seed_texts, slot_index).join(
            probes, ["key", "start", "window"]
        ),
    )


def _extend_hits(hits: DataFrame, placeholder_hits: DataFrame) -> DataFrame:
    """Return `hits` plus the placeholder-only hits connected to them by a run of consecutive n-grams."""
    all_hits = hits.withColumn("seed", lit(True)).unionByName(
        placeholder_hits.withColumn("seed", lit(False))
    )
    all_hits = all_hits.distinct().withColumn("shift", col("start") - col("item_start"))
    alignment_keys = "key", "item", "reading", "shift"
    run_id = col("item_start") - dense_rank().over(
        Window.partitionBy(*alignment_keys).orderBy("item_start")
    )
    has_seed = F.max("seed").over(Window.partitionBy(*alignment_keys, "run"))
    return (
        all_hits.withColumn("run", run_id)
        .withColumn("seeded", has_seed)
        .filter("seeded")
        .select(*hits.columns)
    )


def _apply_bloom_filter(ngrams: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the n-grams that pass a Bloom filter built from `index`, and slice `words` down to each n-gram."""
    block_id = shiftrightunsigned("window", 64 - _FILTER_BLOCK_BITS)
    bit_positions = (
        shiftright("window", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_FILTER_BITS_PER_WINDOW)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    ngram_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    blocks = index.groupBy(block_id.alias("block")).agg(
        bit_or(ngram_mask).alias("bits")
    )
    might_contain = (block_id == col("block")) & (
        ngram_mask.bitwiseAND(bitwise_not("bits")) == 0
    )
    candidates = ngrams.join(broadcast(blocks), might_contain, "left_semi")
    return candidates.select(
        "key",
        "reading",
        "start",
        "window",
        pushdown_barrier(_window_tokens("words")).alias("words"),
    )


def _alignments(hits: DataFrame) -> DataFrame:
    """Group hits by document, item, representation and offset, collecting (item position, document word) pairs."""
    words = hits.select(
        "key",
        "item",
        "reading",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        posexplode("words").alias("step", "word"),
    )
    aligned_word = struct((col("item_start") + col("step")).alias("place"), "word")
    return words.groupBy("key", "item", "reading", "shift").agg(
        collect_set(aligned_word).alias("aligned")
    )


def _with_slots(alignments: DataFrame) -> DataFrame:
    """Add `slots`: the aligned positions that are item placeholders, with their type and original word."""

    def add_item_fields(entry: Column) -> Column:
        with_kind = entry.withField("kind", get("template", entry.place))
        return with_kind.withField("original", get("words", entry.place))

    slots = F.filter(
        transform("aligned", add_item_fields), lambda entry: _is_placeholder(entry.kind)
    )
    return alignments.withColumn("slots", pushdown_barrier(slots))


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of constraints between slots that are satisfied, or 1 if there are no constraints."""

    def count_distinct(entries: Column, *fields: str) -> Column:
        values = transform(
            entries, lambda entry: concat_ws(" ", *(entry[name] for name in fields))
        )
        return size(array_distinct(values))

    name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
    repeats = size(slots) - count_distinct(slots, "original")
    consistent_repeats = size(slots) - count_distinct(slots, "original", "word")
    name_collisions = count_distinct(name_slots, "original", "word") - count_distinct(
        name_slots, "word"
    )
    return coalesce(try_divide(consistent_repeats, repeats + name_collisions), lit(1.0))
