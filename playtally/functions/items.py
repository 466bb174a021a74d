"""Rules for classifying virtual items and identifying the transaction legs that consume them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.conditions import first_match
from playtally.functions.text import is_one_of, like_any

CURRENCY = "COINS"

# Upper-cased spend actions, and the usage value for items consumed on purchase.
SPEND_ACTIONS = ("BUYWITHGAMECURRENCY", "USE")
IMMEDIATE = "IMMEDIATE"

# Apps whose item lists mislabel extra moves, the affected code pattern and the replacement class.
OVERRIDE_APPS = (1111, 2222, 3333, 4444)
OVERRIDE_PATTERN = "%PLUS%MOVE%"
OVERRIDE_CLASS = "EXTRA MOVES"

# Fallback classes for unclassified items, by LIKE pattern on the code. The first match wins.
CLASS_PATTERNS = (
    ("EXTRA_MOVE", ("%EXTRA%MOVE%", "%KEEP%PLAY%", "%EXTRA%BU%", "%MOVES%")),
    ("LIVE", ("%LIFE%", "%LIVES%")),
    ("OTHERS", ("%HEART%",)),
)
MISSING_CODE_CLASS = "OTHERS"
DEFAULT_CLASS = "POWER_UP"


def override_item_class(
    app: Column, code: Column, given_class: Column, apps: Sequence[int] = OVERRIDE_APPS
) -> Column:
    """Return the app-provided item class, overriding it for mislabelled extra moves."""
    is_mislabelled = (
        given_class.isNotNull() & app.isin(list(apps)) & code.like(OVERRIDE_PATTERN)
    )
    return F.when(is_mislabelled, OVERRIDE_CLASS).otherwise(given_class)


def infer_item_class(
    code: Column, rules: Sequence[tuple[str, Sequence[str]]] = CLASS_PATTERNS
) -> Column:
    """Infer an item's class from its normalized code."""
    pattern_rules = [
        (like_any(code, patterns), item_class) for item_class, patterns in rules
    ]
    return first_match(
        [(code.isNull(), MISSING_CODE_CLASS), *pattern_rules], DEFAULT_CLASS
    )


def is_spend(action: Column | str) -> Column:
    """Check whether an action spends items. Matching ignores case but does not trim spaces."""
    return is_one_of(action, SPEND_ACTIONS)


def consumed_codes(legs: Column) -> Column:
    """Return the raw item codes consumed by a spend transaction, one per leg.

    A purchase for immediate use consumes all of its credited legs. Any other transaction consumes
    the legs with positive debits and zero credits.
    """
    credit_legs = F.filter(legs, lambda leg: leg["credits"] > 0)
    debit_only_legs = F.filter(
        legs, lambda leg: (leg["debits"] > 0) & (leg["credits"] == 0)
    )
    is_immediate_use = F.array_contains(credit_legs["group"]["usage"], IMMEDIATE)
    return F.when(is_immediate_use, credit_legs).otherwise(debit_only_legs)[
        "resourceId"
    ]


def affects_inventory(usage: Column | str) -> Column:
    """Check whether a leg affects a balance. Items consumed on purchase never do."""
    return ~F.upper(usage).eqNullSafe(IMMEDIATE)
