"""Extract the main text of web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Each
host's pages are merged into one tree whose nodes represent the same DOM position across pages.
Template content is identical on every page, while articles vary in layout and text. Both kinds of
variation are measured by entropy, and low-importance branches are pruned from every page.

The tree is built by counting hashes with partial aggregation, so no task holds an entire host.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.labelled import distinct_buckets, whole_words
from playtally.llm.markup import Page, digest
from playtally.llm.pruning import SiteNode, flag_boilerplate, extract_page_text
from playtally.llm.tasks import iter_text_chunks, share, to_struct_array
from playtally.llm.words import Words
from playtally.operators.joins import join_aggregate
from playtally.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_OUTLINE_SCHEMA = (
    "struct<story:long,nodes:array<struct<node:long,chars:long,features:array<int>>>>"
)

# A node's presentation entropy gets more weight with each additional distinct layout.
_ATTENUATION = 0.9


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for the pruning threshold, use of markup hints and broadcast size limit.

    ``min_importance`` is the importance needed to keep a block within an article, as a fraction of
    the importance of the article's main text.
    """

    min_importance: float = 0.5
    use_markup: bool = True
    max_broadcast_nodes: int = 500_000


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return pages.select(
        "page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html"
    )


def _parse_pages(hosts: pa.Array, htmls: pa.Array) -> Iterator[Page]:
    for row_slice, texts in iter_text_chunks(htmls):
        for host, html in zip(hosts[row_slice].to_pylist(), texts):
            yield Page(host, html.decode(errors="replace"))


def _build_page_outlines(pages: Iterable[Page]) -> pa.Array:
    """Return each page's article hash and its nodes with their 31-bit feature hashes.

    A node's first feature is its layout, as a negative number. Its distinct words and links follow.
    """
    article_hashes = []
    node_counts = []
    node_keys = []
    layouts = []
    char_counts = []
    contents = []
    for page in pages:
        nodes, is_boilerplate = page.nodes, flag_boilerplate(page.nodes)
        article_text = " ".join(
            text for node, text in page.blocks if not is_boilerplate[node]
        )
        article_hashes.append(digest(article_text, nodes[0].key))
        nodes_by_key = defaultdict(list)
        texts_by_key = defaultdict(list)
        for node in nodes:
            nodes_by_key[node.key].append(node)
            texts_by_key[node.key] += (f"{digest(link):x}" for link in node.links)
        for node, text in page.blocks:
            texts_by_key[nodes[node].key].append(text)
        node_counts.append(len(nodes_by_key))
        for key, node_group in nodes_by_key.items():
            node_keys.append(key)
            layouts.append(~(digest(",".join(node_group[0].layout)) >> 32))
            char_counts.append(sum(node.chars for node in node_group))
            contents.append(" ".join(texts_by_key[key]).encode())
    node_indices, word_hashes = distinct_buckets(
        *whole_words(Words.of(contents)), 1 << 31
    )
    starts = np.searchsorted(node_indices, np.arange(len(node_keys) + 1))
    features = np.insert(word_hashes, starts[:-1], layouts).astype(np.int32)
    features_by_node = pa.ListArray.from_arrays(
        starts + np.arange(len(starts)), features
    )
    node_structs = to_struct_array(
        node=node_keys, chars=char_counts, features=features_by_node
    )
    nodes_by_page = pa.ListArray.from_arrays(np.cumsum([0, *node_counts]), node_structs)
    return to_struct_array(story=article_hashes, nodes=nodes_by_page)


def _extract_outlines(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
    chunks = [
        _build_page_outlines(_parse_pages(hosts[row_slice], htmls[row_slice]))
        for row_slice, _ in iter_text_chunks(htmls)
    ]
    return pa.concat_arrays(chunks)


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Materialize every host's style tree nodes that occur on multiple pages, with their entropies.

    ``presentation`` is the entropy of a node's layouts, and ``variety`` is that entropy attenuated
    for nodes with few layouts. ``content`` is 1 minus the mean entropy of its words and links
    across pages. All entropies use log base ``n_pages``. Pages are deduplicated by article text so
    that copies of an article are not mistaken for a template.
    """
    is_layout = F.col("feature") < 0
    feature_counts = (
        _with_host(pages)
        .filter(F.col("host") != "")
        .select(
            F.arrow_udf(_extract_outlines, _OUTLINE_SCHEMA)("host", "html").alias(
                "outline"
            )
        )
        .groupBy("outline.story")
        .agg(F.min("outline.nodes").alias("nodes"))
        .select(F.inline("nodes"))
        .select("node", "chars", F.explode("features").alias("feature"))
        .groupBy("node", "feature")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.when(is_layout, F.col("chars"))).alias("chars"),
        )
    )
    count = F.col("count")
    n_pages = F.sum(F.when(is_layout, count))

    def weighted_mean_entropy(weight: Column) -> Column:
        entropy = F.try_divide(
            F.sum(weight * F.log(count)), F.sum(weight) * F.log(n_pages)
        )
        return F.coalesce(entropy, F.lit(0.0))

    return materialize(
        feature_counts.groupBy("node")
        .agg(
            n_pages.alias("n_pages"),
            F.count_if(is_layout).alias("n_layouts"),
            (F.sum("chars") / n_pages).alias("mean_chars"),
            (1 - weighted_mean_entropy(F.when(is_layout, count))).alias("presentation"),
            (1 - weighted_mean_entropy(F.when(~is_layout, count))).alias("content"),
        )
        .filter(F.col("n_pages") > 1)
        .withColumn(
            "variety", F.col("presentation") * (1 - F.pow(_ATTENUATION, "n_layouts"))
        )
    )


def _with_own_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Join each page to the style tree nodes it contains."""

    def extract_node_keys(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        keys_by_page = (
            [node.key for node in page.nodes] for page in _parse_pages(hosts, htmls)
        )
        return pa.array(keys_by_page, pa.list_(pa.int64()))

    pages = pages.withColumn("page", F.xxhash64("page_id", "host", "html"))
    node = F.explode(
        F.arrow_udf(extract_node_keys, "array<long>")("host", "html")
    ).alias("node")
    page_nodes = (
        pages.select("page", node)
        .join(tree, "node")
        .groupBy("page")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("node", "measures"))).alias("own")
        )
    )
    return join_aggregate(pages, page_nodes, ["page"], "left")


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text consists of the blocks left after pruning, with character references decoded and
    whitespace collapsed. It is empty if no blocks remain or the HTML is null. Pages are parsed in
    full, even if malformed or deeply nested. A page whose URL is null or has no host is pruned by
    markup alone. Ties between equally weighted branches go to the first. Duplicate rows get the
    same text, other columns are ignored, and empty input returns no rows.

    Small trees are broadcast and larger ones are joined. Both strategies give the same result.
    """
    tree = trees.select("node", F.array(*SiteNode._fields).alias("measures"))
    pages_with_host = _with_host(pages)

    def extract_texts(
        hosts: pa.Array, htmls: pa.Array, get_tree: Callable[[int], Mapping]
    ) -> pa.Array:
        indexed_pages = enumerate(_parse_pages(hosts, htmls))
        pruning_args = settings.min_importance, settings.use_markup
        texts = (
            extract_page_text(page, get_tree(row_index), *pruning_args)
            for row_index, page in indexed_pages
        )
        return pa.array(texts, pa.string())

    if tree.count() <= settings.max_broadcast_nodes:
        broadcast_tree = share(
            pages.sparkSession, dict(zip(*tree.toArrow().to_pydict().values()))
        )

        def extract_with_broadcast_tree(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
            return extract_texts(hosts, htmls, lambda _: broadcast_tree.value)

        text = F.arrow_udf(extract_with_broadcast_tree, "string")("host", "html")
    else:

        def extract_with_joined_nodes(
            hosts: pa.Array, htmls: pa.Array, page_nodes: pa.Array
        ) -> pa.Array:
            return extract_texts(
                hosts,
                htmls,
                lambda row_index: dict(page_nodes[row_index].as_py() or ()),
            )

        pages_with_host = _with_own_nodes(pages_with_host, tree)
        text = F.arrow_udf(extract_with_joined_nodes, "string")("host", "html", "own")
    extracted = pages_with_host.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
