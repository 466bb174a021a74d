"""Rules for assigning accounts to payer, VIP and progression segments."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.conditions import first_match, holds

# Minimum lifetime revenue for VIP status.
VIP_REVENUE_THRESHOLD = 500

PAYER_LABELS = {0: "Non-Payer", 1: "Payer"}

# Inclusive upper bound of each progression band. An open-ended band follows the last bound.
LEVEL_BAND_EDGES = (0, 60, 120, 180, 500, 1000, 2000, 3000, 4000, 5000)


def is_payer() -> Column:
    """Check whether ``payer_ind`` is 1. Never null."""
    return holds(F.col("payer_ind") == 1)


def payer_label(payer_flag: Column) -> Column:
    """Map the payer flag to its label; null for values other than 0 and 1."""
    return first_match(
        (payer_flag == flag, label) for flag, label in PAYER_LABELS.items()
    )


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount half up to two decimal places."""
    return F.round(amount, 2)


def is_vip(lifetime_revenue: Column, threshold: int = VIP_REVENUE_THRESHOLD) -> Column:
    """Check whether revenue, rounded to cents, meets the threshold. False for null revenue."""
    return holds(round_to_cents(lifetime_revenue) >= threshold)


def level_band(max_level: Column) -> Column:
    """Return the zero-based progression band index, or null if the level is null."""
    band_rules = [
        (max_level <= edge, band) for band, edge in enumerate(LEVEL_BAND_EDGES)
    ]
    return first_match([*band_rules, (max_level.isNotNull(), len(LEVEL_BAND_EDGES))])


def level_bucket(max_level: Column) -> Column:
    """Return the progression band label, or ``Others`` if the level is null."""
    labels = [
        "No Level",
        *(f"Levels {low + 1} - {high}" for low, high in pairwise(LEVEL_BAND_EDGES)),
        f"Levels {LEVEL_BAND_EDGES[-1]}+",
    ]
    return F.coalesce(F.get(F.lit(labels), level_band(max_level)), F.lit("Others"))
