"""Clean and parse client-reported strings. Malformed input returns null instead of raising."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\s*[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?\s*"
_INTEGER_PATTERN = r" *[+-]?\d+ *"


def normalize_code(text: Column | str) -> Column:
    """Upper-case a code and trim spaces. Tabs are not trimmed, so they produce a distinct code."""
    return F.upper(F.trim(text))


def is_one_of(text: Column | str, names: Iterable[str]) -> Column:
    """Check whether the untrimmed text equals any of the names, ignoring case."""
    return F.upper(text).isin([name.upper() for name in names])


def like_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any of the ``LIKE`` patterns."""
    return reduce(or_, (text.like(pattern) for pattern in patterns), F.lit(False))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null.

    Casting the result is much faster than ``try_cast``, which throws and catches an exception for
    every invalid value.
    """
    return F.when(is_full_match(text, pattern), text)


def build_list_pattern(element_pattern: str, separator: str = ",") -> str:
    """Build a regex that matches a delimited list of one or more elements.

    The quantifier is possessive, so long lists cannot overflow the stack.
    """
    return rf"{element_pattern}(?:{separator}{element_pattern})*+"


def short_version(version: Column | str) -> Column:
    """Truncate a version to major.minor: ``1.20.3`` becomes ``1.20`` and ``7`` is unchanged."""
    return F.substring_index(version, ".", 2)


def finite_number(text: Column) -> Column:
    """Parse text as a double, returning null unless it is a finite decimal number."""
    number = null_unless_matches(text, _NUMBER_PATTERN).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def strip_brackets(text: Column) -> Column:
    """Remove square brackets from both ends."""
    return F.btrim(text, F.lit("[]"))


def parse_list_elements(
    text: Column, element_pattern: str = _INTEGER_PATTERN
) -> Column:
    """Parse a serialized list, such as ``[3, 4]``, into an array of strings.

    Return null unless every element matches ``element_pattern``. ``7`` is valid; ``[]`` is not.
    """
    return F.split(
        null_unless_matches(strip_brackets(text), build_list_pattern(element_pattern)),
        ",",
    )


def sum_serialized_list(text: Column) -> Column:
    """Sum a serialized list of integers, returning null if any element is not an integer."""
    numbers = parse_list_elements(text).cast("array<double>")
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
