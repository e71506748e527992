"""Command-line interface for the corpus operators: ``python -m regionlens.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from regionlens.llm import queries
from regionlens.runtime.session import get_session

QUERIES = (
    queries.quality_scores,
    queries.licence_labels,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.nearest_embeddings,
    queries.mix_sources,
    queries.token_digests,
    queries.shard_documents,
    queries.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result to Parquet."""
    parser = argparse.ArgumentParser(
        "python -m regionlens.llm", description="Corpus operators."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        help_text = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=help_text)
        subparser.add_argument("data", help="folder of Parquet tables")
        subparser.add_argument("out", help="new Parquet table for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_session(f"regionlens {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
