"""Cached tokenization that matches `tokenizers` or `sentencepiece` exactly and encodes each distinct word once.

A BPE tokenizer splits text into pre-tokens and encodes each independently. This module splits text only
at guaranteed pre-token boundaries, producing "words" of one or a few pre-tokens. Words missing from the
worker's cache are encoded by the library, and a text's token ids are the concatenation of its words' ids.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, pre_tokenizers

from ledgerscore.llm.arrays import Ragged, lengths_to_offsets, string_hashes
from ledgerscore.llm.tasks import WorkerSingleton

# A worker's word cache is cleared when it exceeds this size.
CACHE_BYTES = 96 * 2**20

_ENCODE_BATCH_SIZE = 1_000
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Latin, Greek and Cyrillic letters. None of them combines with the preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Tokenizer pipeline steps that never depend on context across a word boundary.
_LOCAL_STEPS = {"NFC", "Lowercase", r"Replace \s+", "ByteLevel"}
_WORD_SPLITS = {
    "ByteLevel regex",
    r"Split 's|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def create_worker_encoder(
    spark: SparkSession, tokenizer_path: str, specials_as_text: bool = False
) -> WorkerSingleton:
    """Create a per-worker `CachedEncoder` from a JSON or `.model` file on the driver."""
    path = Path(tokenizer_path)
    if path.suffix == ".model":
        return WorkerSingleton(spark, SentencePieceEncoder, path.read_bytes())
    return WorkerSingleton(
        spark, Encoder, path.read_text(encoding="utf-8"), specials_as_text
    )


class WordTable:
    """A hash table mapping byte strings to their insertion index, with about 20 bytes of overhead per entry.

    Uses vectorized linear probing and compares the full words to resolve hash collisions.
    """

    def __init__(self):
        self.words = pa.array([], pa.large_binary())
        self._slots = np.full(2, -1, np.int32)

    @property
    def nbytes(self) -> int:
        """The table's memory usage in bytes."""
        return self.words.nbytes + self._slots.nbytes

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word, or -1 if it is not in the table."""
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        slots = self._home_slots(words)
        while len(pending):
            is_occupied = self._slots[slots] >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = self._slots[slots]
            is_match = pc.equal(self.words.take(entries), words.take(pending)).to_numpy(
                zero_copy_only=False
            )
            indices[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices

    def add(self, words: pa.Array) -> np.ndarray:
        """Insert words and return their indices. The words must be distinct and not already in the table."""
        previous_size = num_indexed = len(self.words)
        self.words = pa.concat_arrays([self.words, words])
        if 2 * len(self.words) > len(self._slots):
            self._slots, num_indexed = (
                np.full(2 << len(self.words).bit_length(), -1, np.int32),
                0,
            )
        entries = np.arange(num_indexed, len(self.words))
        slots = self._home_slots(self.words[num_indexed:])
        while len(entries):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return np.arange(previous_size, len(self.words))

    def _home_slots(self, words: pa.Array) -> np.ndarray:
        return (
            string_hashes(words) >> np.uint64(65 - len(self._slots).bit_length())
        ).view(np.int64)


class CachedEncoder(ABC):
    """A tokenizer with a word cache. It does not add special tokens, truncate or pad.

    If the tokenizer's steps are not known to respect word boundaries, each text is treated as a single word.
    """

    def __init__(self, cache_bytes: int):
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as unsigned 32-bit integers."""
        word_indices, words = self.split(texts)
        return word_indices.expanded(self.word_ids(words))

    def split(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Split texts into dictionary-encoded words, returning each text's word indices and the distinct words."""
        text_bytes, is_boundary = self._cut(Ragged.of_bytes(texts))
        is_boundary[text_bytes.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = Ragged(text_bytes.values, offsets).as_bytes().dictionary_encode()
        return (
            Ragged(words.indices.to_numpy(), offsets.searchsorted(text_bytes.offsets)),
            words.dictionary,
        )

    def word_ids(self, words: pa.Array) -> Ragged:
        """Return the token ids of the given distinct words, encoding cache misses with the tokenizer library."""
        if (
            self._known.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._cache_bytes
        ):
            self._forget()
        entries = self._known.find(words)
        cache_misses = words.filter(entries < 0)
        self._ids = Ragged.stacked(
            [self._ids, self._encode_new(cache_misses.cast(pa.large_string()))]
        )
        entries[entries < 0] = self._known.add(cache_misses)
        return self._ids.take(entries)

    @property
    @abstractmethod
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""

    @abstractmethod
    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text."""

    @abstractmethod
    def _cut(self, text_bytes: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the bytes of each text's words and a word boundary mask over all byte offsets, including the end."""

    @abstractmethod
    def _encode_new(self, words: pa.Array) -> Ragged:
        """Encode each word with the tokenizer library, bypassing the cache."""

    def _forget(self) -> None:
        self._known, self._ids = WordTable(), Ragged.of_rows([], np.uint32)


class Encoder(CachedEncoder):
    """A cached encoder built from a `tokenizers` JSON definition."""

    def __init__(
        self,
        definition: str,
        specials_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ):
        super().__init__(cache_bytes)
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._cuts = _build_boundary_table(json.loads(definition)).ravel()
        self._spellings = _spellings(self.tokenizer) if self._cuts.any() else {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def decode(self, ids: Ragged) -> list[str]:
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return self.tokenizer.decode_batch(
                ids.as_lists().to_pylist(), skip_special_tokens=False
            )
        return [
            text.decode(errors="replace")
            for text in ids.expanded(self._token_bytes).as_bytes().to_pylist()
        ]

    def _cut(self, text_bytes: Ragged) -> tuple[Ragged, np.ndarray]:
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], _WIDE_SPACE_BYTES
        )
        return text_bytes, is_boundary

    def _encode_new(self, words: pa.Array) -> Ragged:
        letters = "".join(map(chr, self._spellings)).strip()
        if not letters:
            return _encode_in_batches(self._encode_each, words)
        is_plain = pc.match_substring_regex(words, f"^ [{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        other_ids = _encode_in_batches(self._encode_each, words.filter(~is_plain))
        plain_ids = _encode_in_batches(self._encode_plain, words.filter(is_plain))
        indices = (
            np.where(is_plain, len(other_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return Ragged.stacked([other_ids, plain_ids]).take(indices)

    def _encode_plain(self, words: list[str]) -> Ragged:
        """Encode words consisting of a space followed by letters.

        Each is a single pre-token, so it can be passed directly to the model, which halves encoding time.
        """
        tokenize = self.tokenizer.model.tokenize
        translation_table = self._spellings
        pre_tokens = (word.translate(translation_table) for word in words)
        return Ragged.of_rows(
            [[token.id for token in tokenize(pre_token)] for pre_token in pre_tokens],
            np.uint32,
        )

    def _encode_each(self, words: list[str]) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return Ragged.of_rows([encoding.ids for encoding in encodings], np.uint32)

    @cached_property
    def _token_bytes(self) -> Ragged:
        """The raw bytes of each token, indexed by token id.

        A byte-level vocabulary maps visible bytes to themselves and the rest to consecutive code points
        starting at U+0100.
        """
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        char_to_byte = dict(
            zip(
                alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
            )
        )

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return Ragged.of_bytes(
            pa.array([token_to_bytes(token or "") for token in tokens])
        )


class SentencePieceEncoder(CachedEncoder):
    """A cached encoder for a `sentencepiece` model, which always treats control token strings as plain text.

    The model prepends a space marker to every input. The space between two words is therefore dropped
    when splitting and restored when the second word is encoded on its own.
    """

    def __init__(self, model: bytes, cache_bytes: int = CACHE_BYTES):
        super().__init__(cache_bytes)
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.vocabulary_size))
        has_multiword_pieces = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        self._may_cut = (
            not has_multiword_pieces
            and self.processor.normalize("1 2") == f"{_SPACE_MARK}1{_SPACE_MARK}2"
        )

    @property
    def vocabulary_size(self) -> int:
        return len(self.processor)

    def decode(self, ids: Ragged) -> list[str]:
        return list(map(self.processor.decode, ids.as_lists().to_pylist()))

    def _cut(self, text_bytes: Ragged) -> tuple[Ragged, np.ndarray]:
        data = text_bytes.values
        # Split only on spaces that follow visible ASCII or U+00C0 to U+07FF. Neither range contains whitespace.
        is_separator = np.zeros(len(data) + 1, bool)
        is_separator[1:] = (data > ord(" ")) & (data <= ord("~"))
        is_separator[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_separator[:-1] &= (data == ord(" ")) & self._may_cut
        is_separator[text_bytes.offsets] = is_separator[text_bytes.offsets - 1] = False
        return (
            text_bytes.filter(~is_separator[:-1]),
            np.roll(is_separator, 1)[~is_separator],
        )

    def _encode_new(self, words: pa.Array) -> Ragged:
        return _encode_in_batches(
            lambda batch: Ragged.of_rows(
                self.processor.encode(batch, num_threads=1), np.uint32
            ),
            words,
        )


def _encode_in_batches(
    encode_fn: Callable[[list[str]], Ragged], words: pa.Array
) -> Ragged:
    """Apply `encode_fn` to the words in batches and concatenate the resulting token ids."""
    batches = (
        words.slice(start, _ENCODE_BATCH_SIZE)
        for start in range(0, len(words), _ENCODE_BATCH_SIZE)
    )
    encoded_batches = (
        encode_fn(batch.to_numpy(zero_copy_only=False).tolist()) for batch in batches
    )
    return Ragged.stacked([Ragged.of_rows([], np.uint32), *encoded_batches])


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from code points to their normalized, pre-tokenized form.

    Covers the leading space and every letter that does not split a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    # The model does not handle added tokens, so disable the fast path if one could occur in a plain word.
    if any(
        set(token.content) <= {" ", *_LETTERS}
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    letter_map = {
        ord(letter): pre_tokenize(letter)[0]
        for letter in _LETTERS
        if len(pre_tokenize(f" a{letter}a")) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0].removesuffix("a"), **letter_map}


def _build_boundary_table(definition: dict) -> np.ndarray:
    """Build a lookup table marking the adjacent byte pairs that always have a pre-token boundary between them."""
    is_boundary = np.zeros((256, 256), bool)
    steps = {
        *_describe_steps(definition["normalizer"]),
        *_describe_steps(definition["pre_tokenizer"]),
    }
    added_tokens = definition["added_tokens"]
    has_match_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    if (
        has_match_flags
        or not steps & _WORD_SPLITS
        or steps - _WORD_SPLITS - _LOCAL_STEPS
    ):
        return is_boundary
    is_boundary[ord("!") :, list(b" \t\n\r")] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        is_boundary[content[:-1], content[1:]] = False
    return is_boundary


def _describe_steps(step: dict | None) -> Iterable[str]:
    """Return a short description of each step in a normalizer or pre-tokenizer."""
    match step:
        case None:
            return []
        case {"normalizers": substeps} | {"pretokenizers": substeps}:
            return [name for substep in substeps for name in _describe_steps(substep)]
        case {"type": "ByteLevel", "add_prefix_space": False}:
            return ["ByteLevel regex" if step.get("use_regex", True) else "ByteLevel"]
        case {"type": "Replace", "content": " "} | {
            "type": "Split",
            "behavior": "Removed",
            "invert": True,
        }:
            return [f"{step['type']} {step['pattern'].get('Regex')}"]
    return [" ".join(map(str, step.values()))]
