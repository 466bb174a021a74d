"""Factories for telemetry rows. All accounts, games and items are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.sources.schemas import TABLE_SCHEMAS

APP = 1111
DAY = date(2022, 8, 7)


def day(offset):
    return DAY + timedelta(days=offset)


def at(seconds=0, days=0):
    """Return a timestamp offset from noon on the base test date."""
    return datetime(2022, 8, 7, 12) + timedelta(days=days, seconds=seconds)


def make_round(uuid, start=at(), **changes):
    return {
        "round_uuid": uuid,
        "application_cd": APP,
        "application_family_name": "Game 1",
        "market_cd": "ios",
        "account_id": 1,
        "payer_ind": 0,
        "application_version_val": "1.2.3",
        "session_uuid": "s",
        "round_start_dt": start.date(),
        "round_start_dttm": start,
        "round_end_dttm": start + timedelta(seconds=10),
        "round_result_cd": "win",
        "attempt_num": 1,
        "room_stc": {"location": "Cove", "name": "level_1", "order": 1},
        "round_moves_stc": {"remaining": 2, "used": 20},
        "round_end_map": {},
        "round_seconds_qty": 10_000,
        "received_dttm": start + timedelta(seconds=11),
    } | changes


def a_session(start=at(), end=at(100), **changes):
    return {
        "session_uuid": "s",
        "application_cd": APP,
        "application_family_name": "GAME 1",
        "account_id": 1,
        "session_dt": start.date(),
        "session_start_dttm": start,
        "session_end_dttm": end,
    } | changes


def make_leg(resource_id, credits=0, debits=0, usage="STORED"):
    return {
        "resourceId": resource_id,
        "credits": credits,
        "debits": debits,
        "group": {"usage": usage},
    }


def make_transaction(timestamp, *legs, action="use"):
    return {"action": action, "dateTime": timestamp, "actions": list(legs)}


def make_item_use(timestamp, resource_id="bomb"):
    return make_transaction(timestamp, make_leg(resource_id, debits=1))


def make_activity(*transactions, **changes):
    row = {"application_cd": APP, "account_id": 1, "activity_dt": DAY}
    return row | {"resource_action_lst": list(transactions)} | changes


def make_balance(name, balance, timestamp):
    group = {"name": name, "type": "booster", "usage": "STORED"}
    return {"group": group, "balance": balance, "dateTime": timestamp}


def a_snapshot(*balances, **changes):
    return {
        "activity_dt": DAY,
        "account_id": 1,
        "payer_ind": 0,
        "application_family_name": "Game 1",
        "application_version_val": "1.2.3",
        "market_cd": "ios",
        "country_stc": {"name": "Norway"},
        "max_level_cd": 10,
        "lifetime_gross_revenue": Decimal(0),
        "balance_lst": list(balances),
    } | changes


LOOKUPS = {
    "games": [{"application_cd": APP, "application_family_name": "Game 1"}],
    "levels": [
        {
            "application_cd": APP,
            "room_name": "LEVEL_1",
            "location_name": "cove",
            "order_num": 1,
        }
    ],
    "game_resources": [{"application_cd": APP, "resource_cd": "Bomb"}],
}


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the named telemetry table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def write_tables(data_dir, **tables):
    """Write every table to the directory as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir, f"{table_name}.parquet"),
        )
    return str(data_dir)


def append_file(data_dir, table_name, rows):
    """Atomically add a Parquet file to a table directory so streams never read a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"delivery-{file_index}.parquet")


def values(df, *columns):
    """Collect rows as sorted tuples, nulls first; return scalars if one column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def count_rows_written(directory, action):
    """Count rows in the Parquet files an action adds, asserting that no existing file is removed."""
    files_before = set(list_parquet_files(directory))
    action()
    files_after = set(list_parquet_files(directory))
    assert files_before <= files_after
    return sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
