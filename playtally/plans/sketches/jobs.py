"""Store daily audience sketches so any window can be estimated without scanning account history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import DateArgument, parse_date
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.plans.sketches.audiences import build_daily_audience_sketches
from playtally.sources.files import join_path
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.telemetry import read_validated_table


def store_audience_sketches(
    spark: SparkSession, data_dir: str, output_dir: str, first_date: DateArgument = None
) -> DataFrame:
    """Overwrite sketches from ``first_date`` onward (all by default) and return the full table."""
    activity = read_validated_table(spark, data_dir, "account_activity")
    sketches = build_daily_audience_sketches(activity)
    table = PartitionedTable.like(
        sketches, join_path(output_dir, "audience_sketches"), ACTIVITY_DATE_COL
    )
    if start_date := parse_date(first_date):
        activity_dates = table.partitions_of(
            activity.filter(F.col(ACTIVITY_DATE_COL) >= start_date)
        )
        table.replace(
            sketches,
            {
                day
                for day in [*activity_dates, *table.partitions()]
                if day >= start_date
            },
        )
    else:
        table.overwrite(sketches)
    return table.read()
