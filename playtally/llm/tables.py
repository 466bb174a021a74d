"""Read the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.telemetry import read_raw_table

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table and validate that its ``REQUIRED_COLUMNS`` are present."""
    df = read_raw_table(spark, data_dir, table)
    missing_columns = [
        name for name in REQUIRED_COLUMNS[table] if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"table {table} lacks {', '.join(missing_columns)}")
    return df
