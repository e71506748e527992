"""Streaming encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` format.

That library is only used for its Unicode tables: it normalizes text, and pre-tokenizes text with
unusual characters. Merging is done by :mod:`.merges`, and decoding by a state machine over token
bytes.
"""

from __future__ import annotations

import codecs
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from regionlens.llm.merges import MergeList, Transducer
from regionlens.llm.word_cache import WordCache, split_at_offsets, split_on_whitespace

ID = np.dtype("<u4")
WINDOW = 4096
STRETCH_BYTES = 2**20
WORDS_PER_BATCH = 4096
# Pre-tokenization looks ahead by fewer characters than this, e.g. to match the contraction 're.
SPLIT_MARGIN = 4
HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)

# No piece spans a visible ASCII character and a following space, so it is safe to split there.
WORD_END = re.compile(rb"(?<=[!-~])(?= )")

# Byte-level pre-tokenization pattern, used when the tokenizer file does not define one.
DEFAULT_PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, itertools.count(256))
    latin1 = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1
    ]


class Vocabulary:
    """A parsed tokenizer file. Raises ``ValueError`` for unsupported features."""

    def __init__(self, path: str):
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        _require_plain_bpe(config)
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.piece = _piece_pattern(config["pre_tokenizer"])
        self.word_end = config["model"].get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        max_id = max([*ids.values(), *self.special.values()])
        self.tokens = [
            tokenizer.id_to_token(token_id) or "" for token_id in range(max_id + 1)
        ]

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.merges = MergeList(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], max_id + 1
        )
        self._inner, self._last = (
            np.array([ids[char + suffix] for char in bytes_to_unicode()])
            for suffix in ("", self.word_end)
        )

    def symbols(
        self, pieces: list[str], unfinished: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' per-byte token ids, with word ends marked, and their byte lengths."""
        encoded = list(map(str.encode, pieces))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        lengths = np.fromiter(map(len, encoded), np.int64, len(pieces))
        symbols = self._inner[data]
        end_indices = np.cumsum(lengths[: len(pieces) - unfinished]) - 1
        symbols[end_indices] = self._last[data[end_indices]]
        return symbols, lengths


class Encoder:
    """Bounded-memory BPE encoder that matches ``tokenizers`` with no special tokens added."""

    def __init__(self, vocabulary: Vocabulary, window: int = WINDOW):
        self._vocabulary = vocabulary
        self._window = window
        self._split = vocabulary.splitter.pre_tokenize_str
        normalizer = vocabulary.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._drops_white_space = not self._split(" \t\n\v\f\r")
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as token ids, packed as little-endian unsigned 32-bit integers."""
        if all(len(text) <= STRETCH_BYTES for text in texts):
            return self._cache.encode(self._words(texts)).to_pylist()
        return [b"".join(self._encode_stretches(text)) for text in texts]

    def stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Encode text without special tokens, yielding ids once no later chunk can change them."""
        transducer = Transducer(self._vocabulary.merges)
        text = ""
        for chunk in _split_at_normalization_boundaries(chunks):
            pieces, unfinished, text = self._settled_pieces(
                text + self._normalize(chunk)
            )
            if pieces:
                yield transducer.feed(
                    *self._vocabulary.symbols(pieces, unfinished), unfinished
                )
        if pieces := self._pieces(text):
            yield transducer.feed(*self._vocabulary.symbols(pieces), unfinished=False)

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, using the faster ``regex`` engine if it is printable.

        That engine agrees with ``tokenizers`` on all characters in Python's Unicode database.
        """
        if text.isprintable():
            return self._vocabulary.piece.findall(text)
        return [text[start:end] for _, (start, end) in self._split(text)]

    def _settled_pieces(self, text: str) -> tuple[list[str], bool, str]:
        """Return the finalized pieces, whether the last is unfinished, and the remaining text."""
        pieces = []
        split_at = len(text) - 2 * SPLIT_MARGIN
        for _, (start, end) in self._split(text):
            if end <= len(text) - SPLIT_MARGIN:
                pieces.append(text[start:end])
            elif start < split_at - SPLIT_MARGIN:
                return [*pieces, text[start:split_at]], True, text[split_at:]
            else:
                return pieces, False, text[start:]
        return pieces, False, ""

    def _encode_stretches(self, text: bytes) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            boundary = WORD_END.search(text, start + STRETCH_BYTES)
            end = boundary.start() if boundary else len(text)
            yield from self._cache.encode(self._words([text[start:end]])).to_pylist()
            start = end

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        """Split texts into independently encodable words. Each special token is its own word."""
        split_texts = map(self._special.split, texts)
        if self._drops_white_space:
            return split_on_whitespace(list(map(b" ".join, split_texts)))
        words = [
            [word for part in parts for word in WORD_END.split(part)]
            for parts in split_texts
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        is_special = pc.is_in(
            words, pa.array(self._vocabulary.special.keys(), pa.binary())
        )
        is_long = pc.greater(pc.binary_length(words), self._window)
        is_unbatchable = pc.or_(
            pc.or_(is_special, is_long), pc.match_substring(words, "\0")
        )
        batchable_words = pc.if_else(is_unbatchable, b"", words).to_numpy(
            zero_copy_only=False
        )
        batched_ids = list(
            map(
                self._encode_together,
                itertools.batched(batchable_words, WORDS_PER_BATCH),
            )
        )
        unbatched_ids = pa.array(
            map(self._encode_alone, words.filter(is_unbatchable).to_pylist()),
            pa.binary(),
        )
        return pc.replace_with_mask(
            pa.concat_arrays(batched_ids), is_unbatchable, unbatched_ids
        )

    def _encode_alone(self, word: bytes) -> bytes:
        if word in self._vocabulary.special:
            return np.array(self._vocabulary.special[word], ID).tobytes()
        text = word.decode(errors="replace")
        chunks = (
            text[start : start + self._window]
            for start in range(0, len(text), self._window)
        )
        return b"".join(ids.astype(ID).tobytes() for ids in self.stream(chunks))

    def _encode_together(self, words: tuple[bytes, ...]) -> pa.BinaryArray:
        """Encode words in one transducer step. Each must fit in a window and have no NUL byte."""
        vocabulary = self._vocabulary
        normalized = self._normalize(b"\0".join(words).decode(errors="replace")).split(
            "\0"
        )
        word_pieces = list(map(self._pieces, normalized))
        if not any(word_pieces):
            return pa.array([b""] * len(words))
        symbols, lengths = vocabulary.symbols(
            list(itertools.chain.from_iterable(word_pieces))
        )
        tokens = Transducer(vocabulary.merges).feed(symbols, lengths, unfinished=False)

        byte_offsets = np.cumsum(np.append(0, lengths))[
            np.cumsum([0, *map(len, word_pieces)])
        ]
        token_offsets = np.searchsorted(
            np.cumsum(vocabulary.merges.lengths[tokens]), byte_offsets, "right"
        )
        return split_at_offsets(tokens.astype(ID), token_offsets * ID.itemsize)


class Decoder:
    """Incrementally decodes token ids to text, buffering at most one incomplete character.

    The output matches ``tokenizers``, special tokens included. If the file defines no decoder, the
    token strings are joined with spaces; ``readable`` decodes their bytes instead, with a space for
    each end-of-word suffix. Invalid UTF-8 becomes U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._spaced = not (readable or vocabulary.has_decoder)
        if self._spaced:
            bytes_by_id = [f" {token}".encode() for token in vocabulary.tokens]
        else:
            byte_decoder = {
                ord(char): byte for byte, char in enumerate(bytes_to_unicode())
            }
            bytes_by_id = [
                _token_bytes(token, vocabulary, byte_decoder)
                for token in vocabulary.tokens
            ]
        self._spellings = pa.array(bytes_by_id, pa.binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next ``ids`` and return the characters they complete."""
        tokens = self._spellings.take(ids[ids < len(self._spellings)])
        if not len(tokens):
            return ""
        data = memoryview(tokens.buffers()[2])[: tokens.total_values_length]
        skip_leading_space, self._started = self._spaced and not self._started, True
        return self._characters.decode(data[skip_leading_space:])

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remainder, self._started = self._characters.decode(b"", final=True), False
        self._characters.reset()
        return remainder

    def decode(self, packed_ids: bytes) -> str:
        """Decode a complete text from its packed token ids."""
        ids = np.frombuffer(packed_ids, ID)
        parts = [
            self.feed(ids[start : start + WINDOW])
            for start in range(0, len(ids), WINDOW)
        ]
        return "".join([*parts, self.finish()])


def _token_bytes(
    token: str, vocabulary: Vocabulary, byte_decoder: dict[int, int]
) -> bytes:
    if token.encode() in vocabulary.special:
        return token.encode()
    stem = token.removesuffix(vocabulary.word_end)
    return stem.translate(byte_decoder).encode("latin-1") + b" " * (stem != token)


def _split_at_normalization_boundaries(chunks: Iterable[str]) -> Iterator[str]:
    """Rechunk text, splitting only before characters that never compose with preceding ones."""
    pending = ""
    for chunk in chunks:
        split_at = len(chunk) - 1
        while split_at >= 0 and _may_compose(chunk[split_at]):
            split_at -= 1
        if split_at < 0:
            pending += chunk
        else:
            yield pending + chunk[:split_at]
            pending = chunk[split_at:]
    yield pending


def _may_compose(char: str) -> bool:
    return unicodedata.category(char)[0] == "M" or ord(char) in HANGUL_VOWELS_AND_FINALS


def _piece_pattern(pre_tokenizer: dict | None) -> regex.Pattern:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False} if pre_tokenizer.get(
            "use_regex", True
        ):
            return regex.compile(DEFAULT_PIECE_PATTERN)
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise ValueError("only byte-level splitting by one pattern is supported")


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in model_options)
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE without prefixes, dropout or stripping is supported"
        )
