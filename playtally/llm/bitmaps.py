"""Compressed bitmaps of 64-bit ids with popcount directories, for ranking ids without a sort.

Each word covers 64 ids and each container covers 64 words. A container stores only its non-empty
words, an occupancy mask and the number of ids preceding each word. Tasks build partial words from
their own partitions, which are merged with a bitwise OR. Ranking an id then takes two popcounts, as
in Jacobson, "Space-efficient Static Trees and Graphs" (1989).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.tasks import broadcast_if_small
from playtally.operators.joins import join_null_safe
from playtally.sources.workspace import materialize

_WORD_BITS, _CONTAINER_BITS = 6, 12
# Each page of the container directory has at most 2^18 entries, giving three levels.
_PAGE_BITS = 18
# A full container takes 1.5 kB.
_MAX_BROADCAST_CONTAINERS = 20_000


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _count_set_bits_below(word: Column, position: Column) -> Column:
    """Count the set bits in ``word`` below bit ``position`` modulo 64."""
    high_mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), position.bitwiseAND(63).cast("int")
    )
    return F.coalesce(F.bit_count(word.bitwiseAND(F.bitwise_not(high_mask))), F.lit(0))


def _with_offsets(blocks: DataFrame, key_bits: int) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per ``bitmap``, ordered by ``block``.

    Sums are computed within each page, then combined recursively across pages.
    """
    page = F.shiftright("block", _PAGE_BITS) if key_bits > _PAGE_BITS else F.lit(0)
    page_window = Window.partitionBy("bitmap", "page").orderBy("block")
    paged = blocks.withColumn("page", page)
    block_offsets = paged.withColumn(
        "offset", F.sum("size").over(page_window) - F.col("size")
    )
    if key_bits > _PAGE_BITS:
        pages = paged.groupBy("bitmap", F.col("page").alias("block"))
        page_offsets = _with_offsets(
            pages.agg(F.sum("size").alias("size")), key_bits - _PAGE_BITS
        )
        base_offsets = page_offsets.select(
            "bitmap", F.col("block").alias("page"), F.col("offset").alias("base")
        )
        block_offsets = join_null_safe(block_offsets, base_offsets, ["bitmap", "page"])
        block_offsets = block_offsets.withColumn(
            "offset", F.col("offset") + F.col("base")
        )
    return block_offsets.select(*blocks.columns, "offset")


def build_bitmaps(members: DataFrame) -> DataFrame:
    """Build and materialize the containers for the 64-bit ``id`` values in each ``bitmap``.

    The directory stores cumulative row counts, so it accounts for duplicate ids and for null ids,
    which sort first. Without duplicates or nulls, these equal the cumulative popcounts.
    """
    word = F.shiftright("id", _WORD_BITS).alias("word")
    words = members.groupBy("bitmap", word).agg(
        F.coalesce(F.bit_or(_bit_mask(F.col("id"))), F.lit(0)).alias("bits"),
        F.count("*").alias("n"),
    )
    block = F.shiftright("word", _CONTAINER_BITS - _WORD_BITS).alias("block")
    containers = words.groupBy("bitmap", block).agg(
        F.bit_or(_bit_mask(F.col("word"))).alias("occupied"),
        F.sort_array(F.collect_list(F.struct("word", "bits", "n"))).alias("words"),
        F.sum("n").alias("size"),
    )
    directory = F.aggregate(
        "words.n",
        F.array("offset"),
        lambda acc, n: F.array_append(acc, F.array_max(acc) + n),
    )
    return materialize(
        _with_offsets(materialize(containers), 64 - _CONTAINER_BITS).select(
            "bitmap", "block", "occupied", "words.bits", directory.alias("directory")
        )
    )


def with_ranks(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` and an ``is_exact`` flag to the rows used to build the bitmaps.

    Rows in a word with duplicate or null ids can't be ranked exactly from its bits. They all get
    the rank of the word's first row with ``is_exact`` false, and the subsequent ranks are reserved
    for them.
    """
    keyed = members.withColumn("block", F.shiftright("id", _CONTAINER_BITS))
    bitmap_index = broadcast_if_small(bitmaps, _MAX_BROADCAST_CONTAINERS)
    word_index = _count_set_bits_below(
        F.col("occupied"), F.shiftright("id", _WORD_BITS)
    )
    word = F.get("bits", word_index)
    base_rank = F.get("directory", word_index)
    is_exact = F.bit_count(word) == F.get("directory", word_index + 1) - base_rank
    rank = base_rank + F.when(
        is_exact, _count_set_bits_below(word, F.col("id"))
    ).otherwise(0)
    return join_null_safe(keyed, bitmap_index, ["bitmap", "block"]).select(
        *members.columns, rank.alias("rank"), is_exact.alias("is_exact")
    )
