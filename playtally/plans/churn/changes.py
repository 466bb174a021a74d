"""Decompose an app's week-over-week churn rate change into mix and rate effects."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, ROUND_DATE_COL
from playtally.functions.conditions import ratio, sum_if
from playtally.settings import CHURN_DAYS

DIMENSIONS = (
    "market_cd",
    "payer_ind",
    "short_app_version_val",
    "main_content_ind",
    "round_result_cd",
    "moves_remaining_group",
)


def churn_change_by_segment(report_df: DataFrame, process_date: date) -> DataFrame:
    """Compare churn by segment across the report's last two weeks with observable churn.

    ``mix_effect`` is the part of the change due to a segment's share of the players, and
    ``rate_effect`` the part due to its churn rate. A segment with no players in one week falls
    back to its rate from the other week, so it has only a mix effect.
    """
    days_before_cutoff = F.datediff(
        F.lit(process_date - timedelta(days=CHURN_DAYS)), ROUND_DATE_COL
    )
    week_filters = {"earlier": days_before_cutoff >= 7, "later": days_before_cutoff < 7}
    weekly_totals = {
        f"{week}_{metric}": sum_if(in_week, column)
        for metric, column in (("dau", "dau"), ("churned", "d7_churned"))
        for week, in_week in week_filters.items()
    }
    segment_structs = [
        F.struct(
            F.lit(name).alias("dimension"), F.col(name).cast("string").alias("segment")
        )
        for name in DIMENSIONS
    ]

    def compute_dau_share(week: str) -> Column:
        return ratio(
            f"{week}_dau",
            F.sum(f"{week}_dau").over(Window.partitionBy(APP, "dimension")),
        )

    def coalesce_churn_rates(*weeks: str) -> Column:
        rates = (ratio(f"{week}_churned", f"{week}_dau") for week in weeks)
        return F.coalesce(*rates, F.lit(0.0))

    old_rate = coalesce_churn_rates("earlier", "later")
    new_rate = coalesce_churn_rates("later", "earlier")
    old_share = F.col("old_share")
    new_share = F.col("new_share")
    return (
        report_df.filter(days_before_cutoff.between(0, 13))
        .select("*", F.inline(F.array(*segment_structs)))
        .groupBy(APP, "dimension", "segment")
        .agg(*(total.alias(name) for name, total in weekly_totals.items()))
        .withColumns(
            {
                "old_share": compute_dau_share("earlier"),
                "new_share": compute_dau_share("later"),
            }
        )
        .dropna(subset=["old_share", "new_share"])
        .select(
            APP,
            "dimension",
            "segment",
            *weekly_totals,
            ((new_share - old_share) * (old_rate + new_rate) / 2).alias("mix_effect"),
            ((new_rate - old_rate) * (old_share + new_share) / 2).alias("rate_effect"),
        )
    )
