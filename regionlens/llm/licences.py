"""Detects licence notices in full texts using a positional index of the notices' rarest words.

A first pass computes the document frequency of each template word. A template's anchors are its
words with the highest inverse document frequency (IDF), and the index stores each anchor's offset
in each template. Every anchor found in a text votes for a candidate start position. Where votes
agree, the key phrases are verified and the whole notice is scored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.blocks import Columns, map_blocks, get_payloads, with_text_columns
from regionlens.llm.columns import encode_utf8
from regionlens.llm.licence_templates import TEMPLATES, Template
from regionlens.llm.words import build_translation_table, hash_words

LETTERS_AND_DIGITS = build_translation_table(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASE_ANCHORS = 2
NOTICE_ANCHORS = 8
AGREEING_ANCHORS = 2
# Maximum distance, in words, between a word's actual and expected position in a fuzzy match.
ALIGNMENT_TOLERANCE = 6
MIN_SCORE = 0.75

MATCH_TYPE = "struct<template: int, label: string, start: long, score: double>"
ADDED_COLUMNS_SCHEMA = f"n_words long, matches array<{MATCH_TYPE}>"


class Match(NamedTuple):
    """A match for the template at index ``template``, beginning at word offset ``start``."""

    template: int
    label: str
    start: int
    score: float


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), ``n_words`` and ``matches`` sorted by position.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters, indexed from
    0. A match's score is the IDF-weighted fraction of template words found near their expected
    position. A template without key phrases matches wherever it appears in full, and scores 1. Null
    and empty texts have no words and no matches. The texts are read twice and never shuffled.
    """
    vocabulary = _Vocabulary(templates)
    index = _TemplateIndex(
        templates, vocabulary, _compute_idf(docs, text, vocabulary), min_score
    )
    return with_text_columns(docs, text, index.scan, ADDED_COLUMNS_SCHEMA, keep)


def format_labels(matches: Column) -> Column:
    """Format the distinct labels in an array of matches as a sorted, comma-separated string."""
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


class _Vocabulary:
    """Maps template words to integer IDs. Out-of-vocabulary words map to -1."""

    def __init__(self, templates: Sequence[Template]):
        texts = [text.encode() for t in templates for text in (t.text, *t.key_phrases)]
        words = hash_words(texts, LETTERS_AND_DIGITS)
        if not texts or not np.diff(words.offsets).all():
            raise ValueError(
                "a scan needs templates, and every template and key phrase a word"
            )
        self._hashes = pd.Index(np.unique(words.hashes))
        self.size = len(self._hashes)

    def number(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word IDs of all texts and the offset at which each starts."""
        hashes, offsets = hash_words(texts, LETTERS_AND_DIGITS)
        return self._hashes.get_indexer(hashes), offsets

    def phrase(self, text: str) -> list[int]:
        return self.number([text.encode()])[0].tolist()


def _compute_idf(docs: DataFrame, text: str, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the corpus IDF of each template word. The last counter holds the document count."""
    size = vocabulary.size

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size + 1, np.int64)
        for block in blocks:
            words, offsets = vocabulary.number(get_payloads(block))
            positions = np.flatnonzero(words >= 0)
            pairs = np.unique(
                np.searchsorted(offsets, positions, "right") * size + words[positions]
            )
            counts += np.append(
                np.bincount(pairs % size, minlength=size), block.num_rows
            )
        yield {"word": np.flatnonzero(counts), "docs": counts[counts > 0]}

    counts = np.zeros(size + 1)
    partial = map_blocks(
        docs.select(encode_utf8(text)), count_partition, "word long, docs long"
    )
    for word, doc_freq in partial.groupBy("word").sum("docs").collect():
        counts[word] = doc_freq
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: _Vocabulary,
        idf: np.ndarray,
        min_score: float,
    ):
        self._templates = list(templates)
        self._vocabulary = vocabulary
        self._idf = idf.tolist()
        self._least_score = min_score
        self._words = [vocabulary.phrase(template.text) for template in templates]
        self._phrases = [
            [
                vocabulary.phrase(phrase)
                for phrase in template.key_phrases or [template.text]
            ]
            for template in templates
        ]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, (template, words) in enumerate(zip(templates, self._words)):
            num_anchors = NOTICE_ANCHORS if template.key_phrases else PHRASE_ANCHORS
            for offset in np.argsort(-idf[words], kind="stable")[:num_anchors].tolist():
                self._postings[words[offset]].append((template_id, offset))
        self._is_anchor = np.isin(np.arange(vocabulary.size + 1), list(self._postings))

    def scan(self, texts: list[bytes]) -> Columns:
        words, offsets = self._vocabulary.number(texts)
        positions = np.flatnonzero(self._is_anchor[words])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        anchors = zip(
            text_ids.tolist(),
            (positions - offsets[text_ids]).tolist(),
            words[positions].tolist(),
        )
        votes = Counter(
            (text_id, position - offset, template_id)
            for text_id, position, word in anchors
            for template_id, offset in self._postings[word]
        )
        matches: list[list[Match]] = [[] for _ in texts]
        for (text_id, start, template_id), count in votes.items():
            if count >= min(AGREEING_ANCHORS, len(self._words[template_id])):
                score = self._score(
                    words[offsets[text_id] : offsets[text_id + 1]], start, template_id
                )
                if score and score >= self._least_score:
                    label = self._templates[template_id].label
                    matches[text_id].append(
                        Match(template_id, label, max(start, 0), score)
                    )
        return {
            "n_words": np.diff(offsets),
            "matches": list(map(self._distinct, matches)),
        }

    def _slack(self, template_id: int) -> int:
        return ALIGNMENT_TOLERANCE if self._templates[template_id].key_phrases else 0

    def _score(self, words: np.ndarray, start: int, template_id: int) -> float:
        """Return a candidate's IDF-weighted match score, or 0 if any key phrase is missing."""
        expected = self._words[template_id]
        tolerance = self._slack(template_id)
        window_start = start - tolerance
        window_end = start + len(expected) + tolerance
        window = [-1] * max(-window_start, 0) + words[
            max(window_start, 0) : window_end
        ].tolist()
        for phrase in self._phrases[template_id]:
            if not any(
                window[i : i + len(phrase)] == phrase for i in range(len(window))
            ):
                return 0.0
        matched = [
            word
            for i, word in enumerate(expected)
            if word in window[i : i + 2 * tolerance + 1]
        ]
        return sum(self._idf[word] for word in matched) / sum(
            self._idf[word] for word in expected
        )

    def _distinct(self, matches: list[Match]) -> list[Match]:
        """Deduplicate nearby matches of the same template, keeping the first.

        An inserted word can make a notice's anchors vote for two nearby start positions.
        """
        deduplicated, last_start = [], {}
        for match in sorted(matches, key=lambda match: (match.start, match.template)):
            previous_start = last_start.get(match.template)
            if previous_start is None or match.start - previous_start > self._slack(
                match.template
            ):
                deduplicated.append(match)
                last_start[match.template] = match.start
        return deduplicated
