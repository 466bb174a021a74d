"""Standardize item classes across games that name and label their items differently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, PLAYER_KEYS
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    item_uses,
)
from playtally.functions.items import (
    OVERRIDE_APPS,
    infer_item_class,
    override_item_class,
)
from playtally.functions.text import normalize_code

ITEM_CLASS = "resource_group_type_cd"


def classify_items(
    resources: DataFrame, override_apps: Sequence[int] = OVERRIDE_APPS
) -> DataFrame:
    """Classify each resource row; ``inferred`` flags a missing class derived from the item code."""
    item_code = normalize_code(ITEM_COL)
    explicit_class = override_item_class(
        F.col(APP), item_code, normalize_code(ITEM_CLASS), override_apps
    )
    return resources.select(
        APP,
        item_code.alias(ITEM_COL),
        F.coalesce(explicit_class, infer_item_class(item_code)).alias(ITEM_CLASS),
        "priority",
        F.col(ITEM_CLASS).isNull().alias("inferred"),
    )


def item_catalog(
    resources: DataFrame, override_apps: Sequence[int] = OVERRIDE_APPS
) -> DataFrame:
    """Deduplicate classified items to one row per app and item code.

    Prefer the lowest priority value (nulls last), then explicit over inferred classes, and break
    remaining ties by class name.
    """
    sort_key = F.struct(F.col("priority").isNull(), "priority", "inferred", ITEM_CLASS)
    return (
        classify_items(resources, override_apps)
        .groupBy(APP, ITEM_COL)
        .agg(F.min(sort_key)[ITEM_CLASS].alias(ITEM_CLASS))
    )


def with_item_class(uses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's class, dropping items that are missing from the app's catalog."""
    return uses.join(catalog, [APP, ITEM_COL])


def item_usage(game_activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per consumed leg of a non-coin catalog item, with its timestamp and class."""
    return with_item_class(item_uses(game_activity), catalog).select(
        *PLAYER_KEYS,
        ACTIVITY_DATE_COL,
        "action",
        OPERATION_TIME_COL,
        F.col(ITEM_COL).alias("debited_resource_col"),
        ITEM_COL,
        ITEM_CLASS,
    )
