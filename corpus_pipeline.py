"""Corpus pipeline: language filtering, toxicity filtering, deduplication, decontamination, mixing.

Each stage is fitted on and applied to the full output of the previous stage. The four filters
return retained rows unchanged, including extra columns. Empty input produces empty output, and
texts are never truncated. Duplicate rows are treated identically until the third stage
deduplicates them.

Each stage lowers ``spark.sql.execution.arrow.maxBytesPerBatch`` unless the session already sets it.
The setting is not restored because the stage's result is evaluated lazily.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import decontamination, language, mixing, simhash, toxicity
from playtally.llm.queries import plan_language_mixture
from playtally.llm.tables import read_corpus_table
from playtally.llm.tasks import limit_arrow_batch_size
from playtally.sources.files import join_path
from playtally.sources.progress import ProgressTracker
from playtally.sources.workspace import IterativeMaterializer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    Rows with a null ``lang`` are classified by their text like any other row.
    """
    limit_arrow_batch_size(spark)
    return language.filter_known_languages(docs, language.fit_language_profiles(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts, keeping null and empty ones.

    Nothing is dropped if either class has no labelled examples.
    """
    limit_arrow_batch_size(spark)
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Null and empty texts form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain a benchmark item. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target weights, adding ``copy_index`` and dropping texts with no words.

    Languages without a target weight keep their existing token share.
    """
    limit_arrow_batch_size(spark)
    _, plan = plan_language_mixture(docs, read_corpus_table(spark, sf_dir, "labels"))
    return mixing.resample(docs, plan)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output to a new subdirectory of ``folder``.

    An interrupted run resumes after the last completed stage, so it must be given the same input
    tables. After a completed run, the next call starts from scratch. Nothing is overwritten or
    deleted.
    """
    progress = ProgressTracker(spark, join_path(folder, "_progress"))
    outputs = {output.rpartition("-")[0]: output for output in progress.done()}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in outputs:
            outputs[name] = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(join_path(folder, outputs[name]))
            progress.record(outputs[name])
        docs = spark.read.parquet(join_path(folder, outputs[name]))
    progress.finish()
    return docs
