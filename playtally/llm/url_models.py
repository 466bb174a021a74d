"""Save and load URL models for later crawls, and evaluate thresholds on reviewed URLs."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.boosting import Forest, Node
from playtally.llm.url_filter import AffixStatistics, UrlModel, classify_urls
from playtally.llm.urls import affixes, lexical_features
from playtally.sources.files import join_path


def _feature_names() -> list[str]:
    return [*lexical_features(), *affixes()]


def save_url_model(model: UrlModel, path: str) -> None:
    """Save a model to a new directory. The output contains hashes but no raw URLs.

    The header is written last, so partial output from an interrupted run can't be loaded.
    """
    statistics = model.statistics
    statistics.counts.write.parquet(join_path(path, "affixes"))
    header = {
        "features": _feature_names(),
        "sizes": dict(statistics.sizes),
        "blocked_share": statistics.blocked_share,
        **asdict(model.forest),
    }
    single_row_df = statistics.counts.sparkSession.range(0, 1, 1, 1)
    single_row_df.select(F.lit(json.dumps(header))).write.text(
        join_path(path, "header")
    )


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    """Load a saved model.

    Trees reference features by index, so a mismatched feature list raises ``ValueError``.
    """
    header_row = spark.read.text(join_path(path, "header")).first()
    if header_row is None:
        raise ValueError(f"the model at {path} is incomplete")
    header = json.loads(header_row.value)
    if header["features"] != _feature_names():
        raise ValueError(
            f"the model at {path} was fitted to the features {header['features']}"
        )
    counts_df = spark.read.parquet(join_path(path, "affixes"))
    statistics = AffixStatistics(counts_df, header["sizes"], header["blocked_share"])
    trees = tuple([Node(*node) for node in tree] for tree in header["trees"])
    return UrlModel(statistics, Forest(header["bias"], header["depth"], trees))


def evaluate_thresholds(
    model: UrlModel,
    validation_df: DataFrame,
    steps: int = 20,
    url: str = "url",
    label: str = "blocked",
) -> DataFrame:
    """Evaluate ``steps`` evenly spaced thresholds, starting at 0, on held-out URLs.

    Returns ``threshold``, ``caught``, ``missed``, ``wrongly_blocked``, ``precision`` and
    ``recall``; ratios with a zero denominator are null. As in ``classify_urls``, a score equal to
    the threshold is allowed, and null URLs are treated as empty. Rows are not deduplicated. Extra
    columns and labels other than 0 or 1 are ignored. With no labelled rows, the result is empty.
    """
    if steps < 1:
        raise ValueError(f"there must be at least one threshold, got {steps}")
    labelled_df = validation_df.select(
        F.col(url).alias("url"), F.col(label).cast("int").alias("label")
    )
    # Use the label as the key so that it is passed through in the page_id column.
    scored_df = classify_urls(
        labelled_df.filter(F.col("label").isin(0, 1)), model, key="label"
    )
    thresholds = F.lit([step / steps for step in range(steps)])
    # Bind the score to a lambda argument so it is evaluated once rather than per threshold.
    n_exceeded = F.transform(
        F.array("score"),
        lambda score: F.size(F.filter(thresholds, lambda threshold: score > threshold)),
    )[0]
    is_positive = (F.col("page_id") == 1).alias("unwanted")
    bins_df = scored_df.groupBy(is_positive, n_exceeded.alias("n_exceeded")).count()
    is_blocked = F.col("step") < F.col("n_exceeded")
    outcomes = {
        "caught": is_blocked & F.col("unwanted"),
        "missed": ~is_blocked & F.col("unwanted"),
        "wrongly_blocked": is_blocked & ~F.col("unwanted"),
    }
    return (
        bins_df.select("*", F.posexplode(thresholds).alias("step", "threshold"))
        .groupBy("threshold")
        .agg(
            *(
                F.sum(F.col("count") * cond.cast("int")).alias(name)
                for name, cond in outcomes.items()
            )
        )
        .withColumn(
            "precision",
            F.try_divide("caught", F.col("caught") + F.col("wrongly_blocked")),
        )
        .withColumn("recall", F.try_divide("caught", F.col("caught") + F.col("missed")))
    )
