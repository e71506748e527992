"""Small test corpora. All words, texts and pages are synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = [
    "ta",
    "ri",
    "mon",
    "el",
    "ção",
    "shu",
    "ver",
    "ki",
    "do",
    "na",
    "bre",
    "is",
]
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = [
    "row",
    "mark",
    "key",
    "size",
    "draw",
    "copies",
    "kept",
    "node",
    "score",
    "a.b",
    "c`d",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two\nthree",
    "\0 nul\0byte \x1c\x1f",
    "İ ΟΔΟΣ Éa e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x \N{EM SPACE}漢字 \N{SNOWMAN}",
    "x" * 70_000,
    "la " * 30_000,
]


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(WORDS, [1 / n for n in range(5, len(WORDS) + 5)], k=words)
    )


def make_low_quality_text(seed, words=60):
    """Generate text degraded by symbols, all caps or repeated words."""
    clean_words = prose(seed, words).split()
    variants = [
        (f"{word}$$$" for word in clean_words),
        (f"{word.upper()}!!" for word in clean_words),
        (word for word in clean_words[: words // 10] for _ in range(12)),
    ]
    return " ".join(variants[seed % 3])


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def documents(spark, texts):
    rows = [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_clashing_columns_survive(result_df, source_df):
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )


def write_corpus(output_dir, texts=(), quality_labels=(), pages=()):
    """Write the corpus tables with zero-based ids. ``quality_labels`` apply to the first texts."""

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")

    def make_ids(rows):
        return pa.array(range(len(rows)), pa.int64())

    def to_string_array(values):
        return pa.array(values, pa.string())

    sources = [
        [None, "web", "books", "Code"][doc_id % 4] for doc_id in range(len(texts))
    ]
    write_table(
        "documents",
        doc_id=make_ids(texts),
        text=to_string_array(texts),
        source=to_string_array(sources),
    )
    write_table(
        "labels",
        doc_id=make_ids(quality_labels),
        quality=pa.array(list(map(int, quality_labels)), pa.int32()),
    )
    urls = [f"https://pages.example/{n}" if n % 5 else None for n in range(len(pages))]
    write_table(
        "pages",
        page_id=make_ids(pages),
        url=to_string_array(urls),
        html=to_string_array(pages),
    )
    write_table(
        "embeddings",
        vec_id=make_ids([]),
        embedding=pa.array([], pa.list_(pa.float32())),
    )
    return str(output_dir)
