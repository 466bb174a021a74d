"""Allow or block pages by URL, using a matching rule or falling back to boosted trees.

The model uses lexical features of the URL and a target encoding of each affix: the block rate of
labelled URLs with that affix. Only built-in Spark functions are used, and only the URL column is read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.conditions import coalesce_zero
from playtally.llm.boosting import BoostingSettings, Forest, fit_forest
from playtally.llm.sampling import bounded_sample
from playtally.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    affixes,
    match_longest_rule,
    lexical_features,
    url_parts,
)
from playtally.sources.workspace import materialize

# Training examples use out-of-fold statistics to prevent target leakage.
_FOLDS = 5
# Prior weight, in URLs, for smoothing an affix's block rate toward the overall rate.
_PRIOR_URLS = 5
_MAX_BROADCAST_AFFIXES = 200_000
# In a shuffle join, salting spreads URLs with the same affix over up to this many tasks.
_SALTS = 1024


@dataclass(frozen=True)
class AffixStatistics:
    """Per-fold counts of ``labelled`` and ``blocked`` URLs, keyed by ``kind`` and ``affix`` hash.

    ``counts`` is materialized, and ``sizes`` holds its row count for each kind.
    """

    counts: DataFrame
    sizes: Mapping[str, int]
    blocked_share: float
    max_broadcast_affixes: int = _MAX_BROADCAST_AFFIXES

    def _with_counts(
        self, df: DataFrame, urls_df: DataFrame, kind: str, affix: Column
    ) -> DataFrame:
        """Left-join one affix kind's counts, aliased as ``kind``, to ``df`` (derived from ``urls_df``).

        Counts too large to broadcast use a salted join: they are looked up once per distinct
        (affix, salt) pair, then joined on both keys. This avoids skew when one domain dominates.
        """
        counts_df = self.counts.filter(F.col("kind") == kind).drop("kind")
        affix_matches = affix == F.col(f"{kind}.affix")
        if self.sizes.get(kind, 0) <= self.max_broadcast_affixes:
            return df.join(F.broadcast(counts_df).alias(kind), affix_matches, "left")
        salt = F.pmod(F.xxhash64(*urls_df.columns), F.lit(_SALTS))
        salted_keys_df = urls_df.select(
            affix.alias("affix"), salt.alias("salt")
        ).distinct()
        salted_counts_df = salted_keys_df.join(counts_df, "affix").alias(kind)
        return df.join(
            salted_counts_df, affix_matches & (salt == F.col(f"{kind}.salt")), "left"
        )

    def with_features(
        self, urls_df: DataFrame, held_out_fold: Column | None = None
    ) -> DataFrame:
        """Add a ``features`` array to ``url_parts`` rows: lexical features, then two per affix.

        URLs are shuffled only for affix kinds whose counts are too large to broadcast.
        """
        joined_df, features = urls_df, list(lexical_features().values())

        def sum_folds(counts_col: str) -> Column:
            held_out_count = (
                F.lit(0) if held_out_fold is None else F.get(counts_col, held_out_fold)
            )
            return coalesce_zero(
                sum(F.col(counts_col)[fold] for fold in range(_FOLDS)) - held_out_count
            )

        for kind, affix in _hash_affixes().items():
            joined_df = self._with_counts(joined_df, urls_df, kind, affix)
            n_labelled = sum_folds(f"{kind}.labelled")
            n_blocked = sum_folds(f"{kind}.blocked")
            block_rate = (n_blocked + _PRIOR_URLS * self.blocked_share) / (
                n_labelled + _PRIOR_URLS
            )
            features += [block_rate, n_labelled / (n_labelled + _PRIOR_URLS)]
        vector = F.array(*(feature.cast("double") for feature in features))
        return joined_df.select(*urls_df.columns, vector.alias("features"))


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: affix statistics and boosted trees."""

    statistics: AffixStatistics
    forest: Forest


def _hash_affixes() -> dict[str, Column]:
    return {kind: F.xxhash64(F.lit(kind), affix) for kind, affix in affixes().items()}


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(_FOLDS)).cast("int")


def _parse_urls(df: DataFrame, url: str, passthrough: Column) -> DataFrame:
    return df.select(
        passthrough, *(part.alias(name) for name, part in url_parts(F.col(url)).items())
    )


def _count_affixes(examples_df: DataFrame) -> DataFrame:
    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *(F.count_if(condition & (F.col("fold") == fold)) for fold in range(_FOLDS))
        )

    affix_structs = [
        F.struct(F.lit(kind).alias("kind"), affix.alias("affix"))
        for kind, affix in _hash_affixes().items()
    ]
    return materialize(
        examples_df.select(
            F.inline(F.array(*affix_structs)), _assign_fold().alias("fold"), "label"
        )
        .groupBy("kind", "affix")
        .agg(
            count_by_fold(F.lit(True)).alias("labelled"),
            count_by_fold(F.col("label") == 1).alias("blocked"),
        )
    )


def label_by_rules(
    pages_df: DataFrame, rules: Sequence[Rule], url: str = "url"
) -> DataFrame:
    """Return ``url`` and a 0/1 ``blocked`` training label for each row that matches a rule."""
    blocked = (
        (match_longest_rule(rules)["verdict"] == BLOCK).cast("int").alias("blocked")
    )
    return _parse_urls(pages_df, url, F.lit(None)).select("url", blocked).dropna()


def fit_url_model(
    labelled_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_examples: int = 20_000,
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Fit a classifier on URLs labelled 1 (block) or 0 (allow).

    Affixes are counted over all examples, and the trees are fitted on a hash-based sample of at
    most ``max_examples``. URLs are deduplicated and count as blocked if any of their labels is 1.
    Other labels are ignored, and null URLs are treated as empty. With no examples, every URL
    scores 0.5.
    """
    parsed_df = _parse_urls(labelled_df, url, F.col(label).cast("int").alias("label"))
    examples_df = materialize(
        parsed_df.filter(F.col("label").isin(0, 1))
        .groupBy(*parsed_df.drop("label").columns)
        .agg(F.max("label").alias("label"))
    )
    n_total, n_blocked = examples_df.agg(
        F.count("*"), coalesce_zero(F.sum("label"))
    ).first()
    counts_df = _count_affixes(examples_df)
    sizes = dict(counts_df.groupBy("kind").count().collect())
    statistics = AffixStatistics(counts_df, sizes, (n_blocked + 1) / (n_total + 2))
    train_df = statistics.with_features(
        bounded_sample(examples_df, "url", max_examples, n_total), _assign_fold()
    )
    forest = fit_forest(materialize(train_df.select("features", "label")), settings)
    return UrlModel(statistics, forest)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` per input row.

    ``score`` is the predicted probability that the URL should be blocked. If no rule matches,
    ``rule`` is null and the URL is blocked when its score is strictly above ``threshold``. A URL
    that is null or lacks ``://`` has an empty host and path, and is scored as usual. URLs are never
    truncated, duplicate rows get the same result, other columns are ignored, and empty input
    returns no rows.
    """
    parsed_df = _parse_urls(pages_df, url, F.col(key).alias("page_id"))
    scored_df = model.statistics.with_features(parsed_df).withColumns(
        {
            "rule": match_longest_rule(rules),
            "score": model.forest.probability(F.col("features")),
        }
    )
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", model_verdict).alias("verdict")
    rule_name = F.col("rule.name").alias("rule")
    return scored_df.select("page_id", "host", "path", rule_name, verdict, "score")
