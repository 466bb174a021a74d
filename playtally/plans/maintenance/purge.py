"""Delete blacklisted accounts' rounds from a history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import MEMBER_KEYS, with_family
from playtally.entities.lookups import normalize_blacklist
from playtally.entities.rounds import ACCOUNT_COL, APP, ROUND_DATE_COL
from playtally.functions.conditions import coalesce_zero
from playtally.operators.joins import join_aggregate
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.workspace import materialize


def purge_barred_rounds(
    history_table: PartitionedTable, blacklist_df: DataFrame
) -> DataFrame:
    """Delete rounds of accounts blacklisted in the round's family and return counts per app and date.

    Only affected date partitions are rewritten. The first pass reads four narrow columns and is
    materialized, because the rewrite deletes the rows it summarizes.
    """
    history_table.finish_rewrites()
    blacklisted_members_df = normalize_blacklist(blacklist_df)
    flag_lookup_df = blacklisted_members_df.distinct().withColumn("barred", F.lit(True))
    flagged_df = join_aggregate(
        with_family(history_table.read()), flag_lookup_df, MEMBER_KEYS, "left"
    )
    purge_counts_df = materialize(
        flagged_df.groupBy(APP, ROUND_DATE_COL).agg(
            F.count("*").alias("rows_before"),
            F.count("barred").alias("rows_removed"),
            F.count_distinct(F.when(F.col("barred"), F.col(ACCOUNT_COL))).alias(
                "accounts_removed"
            ),
        )
    )
    affected_dates = history_table.partitions_of(
        purge_counts_df.filter(F.col("rows_removed") > 0)
    )
    history_table.rewrite(
        with_family(history_table.read(affected_dates)).join(
            blacklisted_members_df, list(MEMBER_KEYS), "left_anti"
        ),
        affected_dates,
    )
    remaining_counts_df = (
        history_table.read()
        .groupBy(APP, ROUND_DATE_COL)
        .agg(F.count("*").alias("rows_after"))
    )
    return purge_counts_df.join(
        remaining_counts_df, [APP, ROUND_DATE_COL], "left"
    ).select(
        APP,
        ROUND_DATE_COL,
        "rows_before",
        "rows_removed",
        coalesce_zero("rows_after").alias("rows_after"),
        "accounts_removed",
    )
