"""Player segments as a Type 2 slowly changing dimension (SCD) for point-in-time reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import MEMBER_KEYS, get_member_activity
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import holds
from playtally.functions.segments import is_payer, is_vip, level_band
from playtally.operators.calendar import daily_window

_STATE_COLUMNS = ("is_payer", "is_vip", "level_band")


def segment_history(account_activity: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's payer, VIP and level segments.

    Conflicting same-day snapshots resolve to the maximum values. Inactivity doesn't end a period.
    ``valid_to`` is exclusive, and null for the current period.
    """
    member_window = daily_window(MEMBER_KEYS, ACTIVITY_DATE_COL)
    state = F.struct(*_STATE_COLUMNS)
    has_changed = ~holds(state == F.lag(state).over(member_window))
    return (
        get_member_activity(account_activity)
        .groupBy(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .agg(
            F.bool_or(is_payer()).alias("is_payer"),
            is_vip(F.max("lifetime_gross_revenue")).alias("is_vip"),
            level_band(F.max("max_level_cd")).alias("level_band"),
        )
        .withColumn("changed_on", F.when(has_changed, F.col(ACTIVITY_DATE_COL)))
        .withColumn("valid_from", F.max("changed_on").over(member_window))
        .groupBy(*MEMBER_KEYS, "valid_from", *_STATE_COLUMNS)
        .agg(F.count("*").alias("active_days"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(daily_window(MEMBER_KEYS, "valid_from")),
        )
        .select(*MEMBER_KEYS, "valid_from", "valid_to", *_STATE_COLUMNS, "active_days")
    )
