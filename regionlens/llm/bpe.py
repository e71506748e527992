"""Encode a corpus into BPE token ids and decode it back, both without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from regionlens.llm.blocks import Columns, with_task_columns
from regionlens.llm.tokenizer import ID, Decoder, Encoder, Vocabulary
from regionlens.llm.word_cache import BLOCK_BYTES


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text; return ``keep`` columns (all by default), ``n_tokens`` and ``ids``.

    Ids are packed as little-endian unsigned 32-bit integers, ready for memory mapping. Null or
    empty text yields no ids. Special tokens that appear literally in the text map to their ids.
    ``round_trip`` adds the output of :func:`decode` as ``decoded`` in the same pass.
    """

    def encode_blocks(blocks: Iterator[list[bytes]]) -> Iterator[Columns]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for texts in blocks:
            ids = encoder.encode(texts)
            yield {
                "n_tokens": [len(packed) // ID.itemsize for packed in ids],
                "ids": ids,
                "decoded": list(map(decoder.decode, ids)) if round_trip else None,
            }

    added_ddl = "n_tokens long, ids binary" + (", decoded string" if round_trip else "")
    return with_task_columns(
        docs, text_col, encode_blocks, added_ddl, keep, BLOCK_BYTES
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
    readable: bool = False,
) -> DataFrame:
    """Decode packed ids; return ``keep`` columns and ``decoded``. Null ids decode to empty text.

    See :class:`.tokenizer.Decoder` for ``readable``.
    """

    def decode_blocks(blocks: Iterator[list[bytes]]) -> Iterator[Columns]:
        decoder = Decoder(vocabulary, readable)
        for packed in blocks:
            yield {"decoded": list(map(decoder.decode, packed))}

    return with_task_columns(df, ids_col, decode_blocks, "decoded string", keep)
