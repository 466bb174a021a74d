"""Synthetic text generators and edge-case DataFrame builders for the tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an ing ed st wh ly ea sh ou".split(),
    "de": "sch ung ge be keit ä ü tz pf ach ein ver".split(),
    "fr": "eau é oi que ment è ç eux ai le ré ier".split(),
}
INSULTS = ["zorblat", "zorblats", "krovnik", "krovniks", "plyxxo"]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "found score label row copies copy_index count rate domain fingerprint component_id n_tokens "
    "item_id digest license host own page window start end cell tokens vector lists list carried "
    "id group tree position leaf rank term key path rule verdict features bins piece shard"
).split()


def prose(seed, n_words=60, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def insulting(seed, n_words=60, lang="en"):
    rng = random.Random(seed)
    words = prose(seed, n_words, lang).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def table(spark, rows, schema):
    """Build a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    columns = [field.split()[0] for field in schema.split(", ")]
    if rows:
        arrow_table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
        df = spark.createDataFrame(arrow_table, schema).coalesce(2)
    else:
        df = spark.createDataFrame([], schema).coalesce(1)
    return df.withColumns(
        {name: F.lit("x") for name in CLASHING_NAMES if name not in columns}
    )


def documents(spark, rows):
    """Build a DataFrame from rows of ``doc_id``, ``text`` and an optional ``lang``."""
    return table(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, lang string",
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
