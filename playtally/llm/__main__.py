"""Run a corpus query on a directory of tables and save its result."""

import argparse
from collections.abc import Sequence

from playtally.llm import queries
from playtally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.chat_windows,
        queries.chat_digests,
        queries.document_languages,
        queries.document_toxicity,
        queries.near_duplicate_documents,
        queries.mixture_rates,
        queries.benchmark_leaks,
        queries.page_texts,
        queries.document_likelihoods,
        queries.document_licenses,
        queries.nearest_embeddings,
        queries.document_proofs,
        queries.url_verdicts,
        queries.source_divergence,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m playtally.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--save", required=True, metavar="PATH", help="a new folder")
    parser.add_argument("--master", help="default: that of spark-submit, else local[*]")
    options = parser.parse_args(argv)
    result = QUERIES[options.query](build_session(options.master), options.data_dir)
    result.write.parquet(options.save)


if __name__ == "__main__":
    main()
