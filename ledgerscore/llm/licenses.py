"""Detect license notices anywhere in a document without shuffling its text.

Each sliding window of word shingles gets a MinHash signature, whose LSH bands retrieve candidate templates
with a similar window. Each candidate is then verified exactly: some span of the text must contain
enough of the template's shingles.

The window width and band count are derived from the containment threshold. A passage that preserves that
fraction of a template's shingles in position must have a window with a known minimum Jaccard similarity to a
template window. Enough bands are used for that window alone to collide with probability 1 - `MISS_PROBABILITY`.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    array_sort,
    coalesce,
    collect_set,
    exists,
    flatten,
    lit,
    sign,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerscore.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    dictionary_encode_words,
    lengths_to_offsets,
    slices_by_size,
    mix64,
    string_hashes,
    split_text_batches,
)
from ledgerscore.llm.documents import KEY_TYPE, document_key, text_or_empty
from ledgerscore.llm.license_templates import TEMPLATES
from ledgerscore.llm.tasks import Batches, WorkerSingleton

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
BAND_ROWS = 2

# Templates are broadcast, so exceeding this many characters requires additional passes over the documents.
TEMPLATE_CHARS_PER_PASS = 2_000_000

_WINDOW_WIDTHS = (16, 4, 2, 1)
_LEAST_SIMILARITY = 0.5
# Maximum ratio of match length to template length, to allow for insertions such as names.
_STRETCH = 1.5
_SLICE_BYTES = 2**20

# Field order matters: the first two fields make better matches sort first.
_PASSAGES = pa.list_(
    pa.struct(
        {
            "shortfall": pa.int64(),
            "template": pa.int64(),
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "containment": pa.float64(),
        }
    )
)
_PASSAGES_TYPE = from_arrow_type(_PASSAGES).simpleString()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return (doc_id, licenses, matches) for every row, given templates as (license, text) pairs.

    Each match has a `license`, `start` and `end` offsets in code points, and `containment`, the fraction
    of the template's shingles it contains. Matching ignores case and punctuation. Every occurrence of a
    notice is reported; where matches overlap, the more similar and longer one is kept.
    Null and empty texts produce empty lists. Duplicate rows and null ids are scanned normally,
    extra columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    groups = list(
        slices_by_size([len(text) for _, text in templates], TEMPLATE_CHARS_PER_PASS)
    ) or [slice(0, 0)]
    scanned = reduce(
        DataFrame.union,
        (
            _match_templates(texts, templates, group, min_containment)
            for group in groups
        ),
    )
    if len(groups) > 1:
        # Each pass produces at most one distinct list of matches per document.
        merged = flatten(collect_set("passages")).alias("passages")
        per_document = scanned.where(size("passages") > 0).groupBy("key").agg(merged)
        scanned = texts.select("key").join(per_document, "key", "left")
    matched = scanned.select(
        "key.doc_id", _remove_overlaps(coalesce("passages", array())).alias("matches")
    )
    return matched.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _match_templates(
    texts: DataFrame,
    templates: Sequence[tuple[str, str]],
    group: slice,
    min_containment: float,
) -> DataFrame:
    """Match one group of templates in a single pass and return (key, passages) for every text."""
    index = WorkerSingleton(
        texts.sparkSession,
        TemplateIndex,
        list(templates[group]),
        min_containment,
        group.start,
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            passages = pa.array(index.get().passages(batch["text"]), _PASSAGES)
            yield pa.record_batch({"key": batch["key"], "passages": passages})

    return texts.mapInArrow(scan_batches, f"key {KEY_TYPE}, passages {_PASSAGES_TYPE}")


def _remove_overlaps(passages: Column) -> Column:
    """Greedily select non-overlapping passages, best first, and return them sorted by start offset."""

    def append_if_disjoint(acc: Column, passage: Column) -> Column:
        overlaps = exists(
            acc, lambda other: (passage.start < other.end) & (other.start < passage.end)
        )
        return when(overlaps, acc).otherwise(array_append(acc, passage))

    def select_non_overlapping(group: Column) -> Column:
        return _sort_by_start(
            aggregate(
                sort_array(group), array().cast(_PASSAGES_TYPE), append_if_disjoint
            )
        )

    # Bind the sorted passages to a lambda argument so they are sorted once rather than once per group.
    groups = flatten(
        transform(array(_sort_by_start(passages)), _group_overlapping_matches)
    )
    selected = flatten(transform(groups, select_non_overlapping))
    return transform(
        selected, lambda passage: passage.dropFields("shortfall", "template")
    )


def _sort_by_start(passages: Column) -> Column:
    return array_sort(
        passages, lambda left, right: sign(left.start - right.start).cast("int")
    )


def _group_overlapping_matches(in_order: Column) -> Column:
    """Split passages sorted by start into groups of overlapping intervals, so distant ones are never compared."""
    ends = array_prepend(sort_array(in_order["end"]), lit(0).cast("long"))
    overlaps_previous = zip_with(
        in_order["start"], ends, lambda start, end: start < end
    )
    markers = transform(
        overlaps_previous, lambda overlaps, index: when(overlaps, -1).otherwise(index)
    )
    boundaries = array_remove(markers, -1)
    group_starts, group_ends = (
        F.slice(boundaries, start, size(boundaries) - 1) for start in (1, 2)
    )
    return zip_with(
        group_starts,
        group_ends,
        lambda start, end: F.slice(in_order, start + 1, end - start),
    )


def choose_lsh_params(num_shingles: int, min_containment: float) -> tuple[int, int]:
    """Return the largest window width that guarantees enough similarity at this template size, and its band count."""
    max_missing = math.floor(num_shingles * (1 - min_containment) + 1e-9)
    for width in _WINDOW_WIDTHS:
        if width <= num_shingles:
            # At least one of the template's disjoint windows is missing no more shingles than the average.
            missing_per_window = max_missing // (num_shingles // width)
            similarity = (width - missing_per_window) / (width + missing_per_window)
            if similarity == 1:
                return width, 1
            if similarity >= _LEAST_SIMILARITY:
                return width, math.ceil(
                    math.log(MISS_PROBABILITY) / math.log(1 - similarity**BAND_ROWS)
                )
    raise ValueError(
        f"a template needs {SHINGLE_WORDS} words, and the containment must be above 0"
    )


class _TemplateMatch(NamedTuple):
    template: int
    license: str
    first_word: int
    end_word: int
    shared: int
    missing: int


class TemplateIndex:
    """MinHash LSH index that stores template shingles and maps keys to templates per window width and band."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        first_template_id: int = 0,
    ):
        self._min_containment = min_containment
        self._first_number = first_template_id
        self._licenses = [license for license, _ in templates]
        words = _split_words(pa.array([text for _, text in templates], pa.string()))
        self._shingles = [
            list(dict.fromkeys(_shingles(row))) for row in words.to_pylist()
        ]
        band_tables = defaultdict(list)
        for template in range(len(templates)):
            hashes = _shingle_hashes(words.slice(template, 1))
            width, num_bands = choose_lsh_params(len(hashes), min_containment)
            for band in range(num_bands):
                keys = np.unique(_band_keys(hashes, width, band))
                band_tables[width, band].append(
                    pa.table({"key": keys, "template": np.full(len(keys), template)})
                )
        self._bands = {
            band_id: pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("template", "list")])
            for band_id, tables in band_tables.items()
        }

    def passages(self, texts: pa.Array) -> list[list[dict]]:
        """Return all passages that match a template, as one list per text."""
        words = _split_words(texts)
        results = [[] for _ in range(len(texts))]
        for row, templates in self._retrieve(words).items():
            row_words = words[row].as_py()
            positions = defaultdict(list)
            for pos, shingle in enumerate(_shingles(row_words)):
                positions[shingle].append(pos)
            passages = [
                passage
                for template in sorted(templates)
                for passage in self._passages_of(positions, template)
            ]
            results[row] = list(_resolve_match_offsets(passages, row_words, texts[row]))
        return results

    def _retrieve(self, words: pa.ListArray) -> dict[int, set[int]]:
        """Map each row to the candidate templates that share a band key with it, omitting rows with none."""
        hashes = _shingle_hashes(words)
        row_starts = lengths_to_offsets(words.value_lengths())
        candidates = defaultdict(set)
        for (width, band), buckets in self._bands.items():
            bucket_ids = pc.index_in(_band_keys(hashes, width, band), buckets["key"])
            rows = (
                row_starts.searchsorted(
                    pc.indices_nonzero(bucket_ids.is_valid()).to_numpy(), "right"
                )
                - 1
            )
            templates = Ragged.of_lists(
                buckets["template_list"].take(bucket_ids.drop_null()).combine_chunks()
            )
            for pair in np.unique(
                rows[templates.owners()] * len(self._licenses) + templates.values
            ).tolist():
                row, template = divmod(pair, len(self._licenses))
                candidates[row].add(template)
        return candidates

    def _passages_of(
        self, positions: dict[tuple, list[int]], template: int
    ) -> Iterator[_TemplateMatch]:
        """Yield the best non-overlapping spans that meet the containment threshold for a template.

        Gaps between spans are searched again, since the best span for one occurrence can extend into an adjacent one.
        """
        shingles = self._shingles[template]
        global_id = self._first_number + template
        license = self._licenses[template]
        pending = [
            sorted(
                (pos, rank)
                for rank, shingle in enumerate(shingles)
                for pos in positions.get(shingle, ())
            )
        ]
        while pending:
            hits, spans = pending.pop(), []
            for missing, _, end, first in sorted(self._stretches(hits, len(shingles))):
                index = bisect_left(spans, (first, end))
                if all(
                    end <= start or stop <= first
                    for start, stop in spans[max(index - 1, 0) : index + 1]
                ):
                    spans.insert(index, (first, end))
                    yield _TemplateMatch(
                        global_id, license, first, end, len(shingles) - missing, missing
                    )
            if spans:
                starts = [0, *(bisect_left(hits, (end,)) for _, end in spans)]
                stops = [
                    *(
                        bisect_left(hits, (first - SHINGLE_WORDS + 1,))
                        for first, _ in spans
                    ),
                    len(hits),
                ]
                pending += [
                    hits[start:stop]
                    for start, stop in zip(starts, stops)
                    if start < stop
                ]

    def _stretches(
        self, hits: list[tuple[int, int]], num_shingles: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (missing, first_shingle, end_word, first_word) for windows that meet the containment threshold.

        One sliding window ends at each (position, shingle) hit. Shingles are numbered in template order,
        so a complete occurrence sorts before a window that straddles two.
        """
        window, counts = deque(), Counter()
        for pos, shingle in hits:
            window.append((pos, shingle))
            counts[shingle] += 1
            while (
                pos - window[0][0] >= _STRETCH * num_shingles
                or counts[window[0][1]] > 1
            ):
                _, evicted = window.popleft()
                counts[evicted] -= 1
                if not counts[evicted]:
                    del counts[evicted]
            if len(counts) / num_shingles >= self._min_containment:
                first_word, first_shingle = window[0]
                yield num_shingles - len(
                    counts
                ), first_shingle, pos + SHINGLE_WORDS, first_word


def _resolve_match_offsets(
    passages: list[_TemplateMatch], words: list[str], text: pa.Scalar
) -> Iterator[dict]:
    lower_text = pc.utf8_lower(text).as_py()
    word_ends = [0]
    for word in words[: max((passage.end_word for passage in passages), default=0)]:
        word_ends.append(lower_text.index(word, word_ends[-1]) + len(word))
    for template, license, first_word, end_word, shared, missing in passages:
        yield {
            "shortfall": missing - shared,
            "template": template,
            "license": license,
            "start": word_ends[first_word + 1] - len(words[first_word]),
            "end": word_ends[end_word],
            "containment": shared / (shared + missing),
        }


def _split_words(texts: pa.Array) -> pa.ListArray:
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pN]+")
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(tokens.value_lengths())
    ]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.flatten().filter(is_nonempty)
    )


def _shingles(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(SHINGLE_WORDS)))


def _shingle_hashes(words: pa.ListArray) -> np.ndarray:
    """Return a 32-bit hash of the shingle at each word. Shingles that span rows can only add false candidates."""
    word_ids, vocab = dictionary_encode_words(words)
    hashes = word_hashes = string_hashes(vocab)[word_ids.values]
    for offset in range(1, SHINGLE_WORDS):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    return (mix64(hashes) >> np.uint64(32)).astype(np.uint32)


def _band_keys(hashes: np.ndarray, width: int, band: int) -> np.ndarray:
    """Return one band's LSH key for each sliding window. Rolling minima are computed by doubling the span."""
    keys = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for factor, shift in np.random.default_rng(band).integers(
        2**32, size=(BAND_ROWS, 2), dtype=np.uint32
    ):
        min_hashes = hashes * (factor | 1) + shift
        span = 1
        while span < width:
            min_hashes = np.minimum(min_hashes[:-span], min_hashes[span:])
            span = 2 * span
        keys = keys * GOLDEN_RATIO_64 + min_hashes
    return keys
