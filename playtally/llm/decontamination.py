"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Benchmarks within the size limit use a broadcast index; larger ones fall back to a join. In both
cases the documents are scanned at most twice and are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.containment import MATCHES_SCHEMA, ContainmentSettings, ItemIndex
from playtally.llm.containment_join import find_matches_by_join, text_digest
from playtally.llm.tasks import broadcast_if_small, per_text, share
from playtally.sources.workspace import materialize


def _items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.dropna(subset="text")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )


def _try_broadcast_search(
    items_df: DataFrame, settings: ContainmentSettings, text: str
) -> Column | None:
    """Return a column of matches in ``text``, or None if the items are too large to broadcast."""
    size_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    if not size_bytes:
        return F.array().cast(MATCHES_SCHEMA)
    if size_bytes > settings.shard_bytes:
        return None
    index_bc = share(items_df.sparkSession, ItemIndex(items_df.toArrow(), settings))
    return per_text(lambda texts: index_bc.value.search(texts), text, MATCHES_SCHEMA)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and ``containment`` for each key.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. An item has leaked if the
    fraction of its distinct shingles found in the document meets the threshold; ``containment`` is
    the highest such fraction, or 0. Matching ignores case and punctuation and covers the full
    document. An item shorter than a shingle matches wherever its words appear consecutively. Texts
    that are null or have no words never match. An item with a null ID still counts as contamination
    but is omitted from ``item_ids``. Rows with the same key, including null, are aggregated. Other
    columns are ignored. An empty benchmark flags nothing, and empty ``documents`` yields no rows.
    """
    doc_id = F.col(key).alias("doc_id")
    items_df = _items(benchmark)
    matches = _try_broadcast_search(items_df, settings, text)
    if matches is None:
        leaks_df = find_matches_by_join(
            documents.select(F.col(text).alias("text")), items_df, settings
        )
        digests_df = documents.select(doc_id, text_digest(text).alias("digest"))
        doc_matches_df = digests_df.join(broadcast_if_small(leaks_df), "digest", "left")
    else:
        all_docs_df = documents.select(
            doc_id, F.inline_outer(F.lit(None).cast(MATCHES_SCHEMA))
        )
        doc_matches_df = all_docs_df.union(
            materialize(documents.select(doc_id, F.inline(matches)))
        )
    return doc_matches_df.groupBy("doc_id").agg(
        (F.count("containment") > 0).alias("contaminated"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text matches a benchmark item; see ``find_leaks`` for the matching rules."""
    items_df = _items(benchmark)
    matches = _try_broadcast_search(items_df, settings, text)
    if matches is not None:
        return documents.filter(F.size(matches) == 0)
    leaks_df = find_matches_by_join(
        documents.select(F.col(text).alias("text")), items_df, settings
    )
    digests_df = broadcast_if_small(leaks_df.select("digest"))
    return documents.join(
        digests_df, text_digest(documents[text]) == digests_df["digest"], "left_anti"
    )
