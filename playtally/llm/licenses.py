"""Detect licenses by the digest of their canonicalized text.

Canonicalization folds case, strips punctuation, list markers and copyright notices, and normalizes
equivalent spellings. The SHA-256 of the result is then hash-joined to the known license digests.
The whole license must match, so a single changed word, such as an added "not", prevents a match.

Candidates are the entire document and every span of whole lines or sentences with the same first
word and word count as a known text. Tasks emit digests rather than text: one for the document, and
one per distinct matched passage along with the line ranges of all its occurrences.
"""

import hashlib
import re
import unicodedata
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.license_texts import CATEGORIES, LicenseDigest
from playtally.llm.tasks import per_text, share

# Maps spelling variants that don't affect a license's meaning to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "sublicence": "sublicense",
    "v": "version",
    "ver": "version",
    "whilst": "while",
}

# Patterns that mark the start of license terms, and so the end of a copyright holder's name.
TERMS_OPENINGS = (
    "all rights",
    "distributed",
    "everyone is",
    "licen[cs]ed",
    "never",
    "not",
    "permission",
    "redistribution",
    "released",
    "spdx",
    "this",
)

# A full stop after a single letter marks an initial, not the end of a sentence.
_FULL_STOP = r"(?<!\b[^\W\d])[.!?](?!\S)"
# Matches from the copyright marker to the end of the sentence or line, or the start of the terms.
_COPYRIGHT_NOTICE = re.compile(
    r"(?:(?:copyright|copr)[^\w\n]*?(?:©|\(c\)|\d{4}|[<\[{]y)|©|\(c\) ?\d{4})"
    rf".*?(?:{_FULL_STOP}(?: <[^\s<>]*>)?|(?=\b(?:{'|'.join(TERMS_OPENINGS)})\b)|$)",
    re.MULTILINE,
)
_SENTENCE_BOUNDARY = re.compile(r"\s(?:(?<=[.!?].)|(?<=[:;].)(?=\(?\w[.)]\s))")
_LIST_MARKER = re.compile(r"\W*(\d{1,2}|[a-h]|i{1,3})[.)](?!\S)")
_JOINED_PREFIX = re.compile(r"(non|sub)[-‐ ](?=commercial|infringement|licen[cs]e)")
_WORD = re.compile(r"[^\W\d_]+|\d+|&")
_LINE_RANGES_SCHEMA = "array<struct<first_line:long,last_line:long>>"
_PASSAGES_SCHEMA = (
    f"array<struct<digest:binary,places:{_LINE_RANGES_SCHEMA},entire:boolean>>"
)
_LINE_RANGES_ARROW_TYPE = pa.list_(
    pa.struct({"first_line": pa.int64(), "last_line": pa.int64()})
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"digest": pa.binary(), "places": _LINE_RANGES_ARROW_TYPE, "entire": pa.bool_()}
    )
)


class _CanonicalText:
    """Canonicalized ``words``, with the line numbers of sentence boundaries by word offset."""

    def __init__(self, text: str) -> None:
        normalized = _JOINED_PREFIX.sub(
            r"\1", unicodedata.normalize("NFKC", text).casefold()
        )
        lines = _COPYRIGHT_NOTICE.sub(" . ", "\n".join(normalized.splitlines())).split(
            "\n"
        )
        words, self.starts, self.ends = [], {}, {}
        for line_number, line in enumerate(lines, 1):
            for sentence in _SENTENCE_BOUNDARY.split(line):
                marker = _LIST_MARKER.match(sentence)
                if tokens := _WORD.findall(sentence, marker.end() if marker else 0):
                    self.starts[len(words)] = self.ends[len(words) + len(tokens)] = (
                        line_number
                    )
                    words += tokens
        self.words = list(map(EQUIVALENT_SPELLINGS.get, words, words))

    def digest(self, start: int = 0, end: int | None = None) -> bytes:
        return hashlib.sha256(" ".join(self.words[start:end]).encode()).digest()


def compute_license_digest(
    name: str, category: str | None, license_text: str
) -> LicenseDigest | None:
    """Return the ``LicenseDigest`` of a license text, or ``None`` if it has no canonical words."""
    text = _CanonicalText(license_text)
    if not text.words:
        return None
    return LicenseDigest(name, category, text.words[0], len(text.words), text.digest())


def _extract_passages(
    raw_text: bytes,
    lengths_by_first_word: Mapping[str, set[int]],
    known_digests: Container[bytes],
) -> list[tuple]:
    text = _CanonicalText(raw_text.decode(errors="replace"))
    line_ranges = defaultdict(list)
    for start, first_line in text.starts.items():
        for length in lengths_by_first_word.get(text.words[start], ()):
            last_line = text.ends.get(start + length)
            if last_line and length < len(text.words):
                line_ranges[text.digest(start, start + length)].append(
                    (first_line, last_line)
                )
    full_document = (
        text.digest(),
        [(text.starts.get(0), text.ends.get(len(text.words)))],
        True,
    )
    matches = [
        (digest, ranges, False)
        for digest, ranges in line_ranges.items()
        if digest in known_digests
    ]
    return [full_document, *matches]


def _collect_license_digests(
    known_licenses: DataFrame, max_bytes: int
) -> set[LicenseDigest]:
    variants_df = known_licenses.select("license", "category", "text").dropna(
        subset=["license", "text"]
    )
    n_bytes = variants_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *variants_df.columns)))
    ).first()[0]
    if (n_bytes or 0) > max_bytes:
        raise ValueError(
            f"the known licences take {n_bytes} bytes, more than {max_bytes}"
        )
    return {compute_license_digest(*row) for row in variants_df.collect()} - {None}


def scan_licenses(
    documents: DataFrame,
    known_licenses: DataFrame,
    precomputed_digests: Iterable[LicenseDigest] = (),
    max_known_bytes: int = 32 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category``, ``findings`` and ``digest`` for each key.

    ``known_licenses`` has one row of ``license``, ``category`` and ``text`` per variant. Raises
    ``ValueError`` if their total size exceeds ``max_known_bytes``. Variants with a null name or no
    words are ignored, and a variant shared by several licenses matches all of them.
    ``precomputed_digests`` adds variants for which only the digest is available.

    Each finding holds the ``license``, its ``first_line`` and ``last_line``, and whether it spans
    the ``entire`` document. ``category`` is the strictest match in ``CATEGORIES`` order, or null.
    ``digest`` is the hash of the full canonicalized text.

    Documents are never truncated; null text is treated as empty and matches no license. Rows with
    the same key, including null, are aggregated into one row with the smallest digest. Other
    columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    digests = set()
    lengths_by_first_word = defaultdict(set)
    for variant in _collect_license_digests(known_licenses, max_known_bytes).union(
        precomputed_digests
    ):
        digests.add((variant.digest, variant.license, variant.category))
        lengths_by_first_word[variant.opening].add(variant.n_words)
    catalog_df = spark.createDataFrame(
        list(digests), "digest binary, license string, category string"
    )
    lookup_bc = share(
        spark, (dict(lengths_by_first_word), {digest for digest, *_ in digests})
    )

    def extract_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_extract_passages(text, *lookup_bc.value) for text in texts],
            _PASSAGES_ARROW_TYPE,
        )

    is_known = F.col("license").isNotNull()
    finding = F.when(is_known, F.struct("first_line", "last_line", "license", "entire"))
    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    return (
        documents.select(
            F.col(key).alias("doc_id"),
            F.inline(per_text(extract_batch, text, _PASSAGES_SCHEMA)),
        )
        .join(F.broadcast(catalog_df), "digest", "left")
        .filter(is_known | F.col("entire"))
        .select("doc_id", "digest", "entire", "license", "category", F.inline("places"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max(F.struct(strictness, "category"))["category"].alias("category"),
            F.sort_array(F.collect_set(finding)).alias("findings"),
            F.lower(F.hex(F.min(F.when(F.col("entire"), F.col("digest"))))).alias(
                "digest"
            ),
        )
    )
