"""Tests for the streaming BPE encoder and decoder against the ``tokenizers`` library."""

import functools
import hashlib
import itertools
import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regionlens.llm import bpe, queries, tokenizer
from regionlens.llm.merges import MergeList, Transducer
from regionlens.llm.tokenizer import Decoder, Encoder, Vocabulary
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

WORD_ENDS, BYTES = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"aaeth' \n!7Σİ漢\x1c\xa0́각",
    "'re",
    "'ll",
    "the" * 30,
    "!" * 20,
    " " * 15,
]
ANY_FRAGMENT = st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
PLAIN_TEXTS = st.lists(ANY_FRAGMENT, max_size=40).map("".join)
TEXTS = st.lists(PLAIN_TEXTS, max_size=3).map("<|endoftext|>".join)


@functools.cache
def coders(name):
    path = queries.resolve_tokenizer_path(name)
    vocabulary = Vocabulary(path)
    return vocabulary, Decoder(vocabulary), Tokenizer.from_file(path)


def reference_token_ids(reference, text):
    return np.array(reference.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tmp_path):
    sample_texts = [
        row.text for row in queries.read_corpus(spark, sample_dir).collect()
    ]
    texts, (*_, reference), expected = (
        [*corpus.EDGE_CASE_TEXTS, *sample_texts],
        coders(WORD_ENDS),
        [],
    )
    for doc_id, text in enumerate(texts):
        ids = reference_token_ids(reference, text)
        decoded = reference.decode(ids.tolist(), skip_special_tokens=False).encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_tuples(
            queries.token_digests(spark, corpus.write_corpus(tmp_path, texts))
        )
        == expected
    )


@settings(deadline=None)
@given(st.sampled_from(FILES), st.lists(TEXTS, max_size=3), st.sampled_from([7, 4096]))
def test_encode_and_decode_match_reference_tokenizer(name, texts, window):
    vocabulary, decoder, reference = coders(name)
    encoded = Encoder(vocabulary, window).encode([text.encode() for text in texts])
    for text, packed in zip(texts, encoded, strict=True):
        ids = reference_token_ids(reference, text)
        assert packed == ids.tobytes()
        assert decoder.decode(packed) == reference.decode(
            ids.tolist(), skip_special_tokens=False
        )


@settings(deadline=None)
@given(st.sampled_from(FILES), st.lists(PLAIN_TEXTS, max_size=8))
def test_stream_encoding_is_independent_of_chunk_boundaries(name, chunks):
    vocabulary, _, reference = coders(name)
    streamed_ids = itertools.chain.from_iterable(Encoder(vocabulary).stream(chunks))
    assert (
        list(streamed_ids) == reference_token_ids(reference, "".join(chunks)).tolist()
    )


@pytest.mark.parametrize("name", FILES)
def test_encodes_long_text_in_chunks(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "STRETCH_BYTES", 50)
    (vocabulary, _, reference), text = coders(name), corpus.prose(0, 300).replace(
        "a ", "a  \n "
    )
    expected = [reference_token_ids(reference, text).tobytes(), b""]
    assert Encoder(vocabulary).encode([text.encode(), b""]) == expected


def test_trailing_symbol_can_invalidate_merge_chain():
    merges = MergeList(
        [(left, left + 1, 20 - left) for left in reversed(range(6))], ids=21
    )
    assert merges.lookahead == 6
    for num_symbols, expected_tokens in ((6, [20, 18, 16]), (7, [0, 19, 17, 15])):
        transducer = Transducer(merges)
        outputs = [
            transducer.feed(np.array([n]), [1], n < num_symbols - 1)
            for n in range(num_symbols)
        ]
        assert np.concatenate(outputs).tolist() == expected_tokens


def test_unbounded_word_uses_constant_memory():
    vocabulary, *_ = coders(WORD_ENDS)
    transducer = Transducer(vocabulary.merges)
    merges = vocabulary.merges
    for seed in range(40):
        word = corpus.prose(seed).replace(" ", "").replace("çã", "")
        transducer.feed(*vocabulary.symbols([word], unfinished=True), unfinished=True)
        assert len(transducer.pending) < merges.lookahead + merges.lengths.max()


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_incremental_decoding_handles_split_and_invalid_utf8(ids):
    _, decoder, reference = coders(BYTES)
    parts = [
        *(decoder.feed(np.array([token_id])) for token_id in ids),
        decoder.finish(),
    ]
    assert "".join(parts) == reference.decode(ids, skip_special_tokens=False)


def test_dataframe_round_trip_preserves_text_and_other_columns(spark):
    rows = [(None, text) for text in corpus.EDGE_CASE_TEXTS] * 2
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    vocabulary, *_ = coders(BYTES)
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert all(row.decoded == (row.text or "") for row in decoded_df.collect())
    corpus.assert_clashing_columns_survive(
        decoded_df.drop("n_tokens", "ids", "decoded"), docs_df
    )


def test_readable_decoding_replaces_end_of_word_markers_with_spaces():
    vocabulary, *_ = coders(WORD_ENDS)
    (packed,) = Encoder(vocabulary).encode(["Coração,\n漢字".encode()])
    assert Decoder(vocabulary, readable=True).decode(packed) == "coração , 漢字 "


def test_rejects_out_of_order_merges_and_dropout(tmp_path):
    with pytest.raises(ValueError, match="used before"):
        MergeList([(3, 2, 4), (0, 1, 3)], ids=5)
    config = json.loads(Path(queries.resolve_tokenizer_path(BYTES)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(tmp_path / "dropout.json"))
