"""URL parsing, lexical features and hand-written allow/block rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_parts(url: Column) -> dict[str, Column]:
    """Parse a URL into ``url``, ``host`` (ASCII-lowercased), ``path`` and ``query`` columns.

    The host is everything between the first ``://`` and the path, including any port or user info.
    Missing components are empty, as are all three if there is no ``://``. A null URL is treated as
    an empty string.
    """
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {"url": url, "host": ascii_lower(host), "path": path, "query": query}


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a ``path`` prefix on a lowercase ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's display name."""
        return self.host + self.path


def match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``.

    Ties go to the longer host, then to block rules. The result is null if no rule matches.
    """
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name:string,verdict:string>")
    )
    for rule in sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        match_expr = match_expr.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    return match_expr


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for an empty string."""

    def n_log_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def accumulate(acc: Column, character: Column) -> Column:
        run_length = F.when(acc["last"] == character, acc["run"] + 1).otherwise(1)
        total = acc["total"] + n_log_n(run_length) - n_log_n(run_length - 1)
        return F.struct(
            character.alias("last"), run_length.alias("run"), total.alias("total")
        )

    initial = F.struct(
        F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("total")
    )
    total = F.aggregate(F.sort_array(F.split(text, "")), initial, accumulate)["total"]
    length = F.greatest(F.length(text), F.lit(1))
    return F.log2(length) - total / length


def lexical_features() -> dict[str, Column]:
    """Return numeric lexical features of the ``url_parts`` columns, keyed by feature name."""

    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def digit_ratio(part: str) -> Column:
        return count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))

    return {
        "length": F.length("url"),
        "depth": count_matches("path", "[^/]+"),
        "digit_ratio": digit_ratio("url"),
        "entropy": character_entropy(F.col("url")),
        "n_parameters": count_matches("query", "[^&;]+"),
        "n_escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
        "host_length": F.length("host"),
        "host_labels": count_matches("host", "[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "host_digit_ratio": digit_ratio("host"),
    }


def affixes() -> dict[str, Column]:
    """Return the affixes URLs commonly share: TLD, domain, file extension and first path segment."""
    return {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.lower(F.regexp_extract("path", r"\.([0-9A-Za-z]{1,8})\z", 1)),
        "section": F.regexp_extract("path", "^/([^/]*)/", 1),
    }
