"""Schema definitions and validation for the telemetry tables."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_LEG_TYPE = "struct<resourceId:string, credits:bigint, debits:bigint, group:struct<usage:string>>"
_TRANSACTION_TYPE = (
    f"struct<action:string, dateTime:timestamp_ntz, actions:array<{_LEG_TYPE}>>"
)
_ITEM_GROUP_TYPE = "struct<name:string, type:string, usage:string>"
_BALANCE_TYPE = (
    f"struct<group:{_ITEM_GROUP_TYPE}, balance:bigint, dateTime:timestamp_ntz>"
)

TABLE_SCHEMAS = {
    "rounds": """
        round_uuid string, application_cd bigint, application_family_name string,
        market_cd string, account_id bigint, payer_ind int, application_version_val string,
        session_uuid string, round_start_dt date, round_start_dttm timestamp_ntz,
        round_end_dttm timestamp_ntz, round_result_cd string, attempt_num int,
        room_stc struct<location:string, name:string, order:int>,
        round_moves_stc struct<remaining:int, used:int>, round_end_map map<string, string>,
        round_seconds_qty bigint, received_dttm timestamp_ntz
    """,
    "sessions": """
        session_uuid string, application_cd bigint, application_family_name string,
        account_id bigint, session_dt date, session_start_dttm timestamp_ntz,
        session_end_dttm timestamp_ntz
    """,
    "game_activity": f"""
        application_cd bigint, account_id bigint, activity_dt date,
        resource_action_lst array<{_TRANSACTION_TYPE}>
    """,
    "account_activity": f"""
        activity_dt date, account_id bigint, payer_ind int, application_family_name string,
        application_version_val string, market_cd string, country_stc struct<name:string>,
        max_level_cd int, lifetime_gross_revenue decimal(18,4), balance_lst array<{_BALANCE_TYPE}>
    """,
    "blacklist": "account_id bigint, application_family string",
    "games": "application_cd bigint, application_family_name string",
    "levels": "application_cd bigint, room_name string, location_name string, order_num int",
    "game_resources": """
        application_cd bigint, resource_cd string, resource_group_type_cd string, priority int
    """,
    "live_events": """
        live_event_id bigint, application_cd bigint, event_name string, start_dt date, end_dt date
    """,
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unexpected type."""


def require_schema(df: DataFrame, table: str) -> None:
    """Validate ``df`` against a telemetry table's schema. See ``require_columns``."""
    require_columns(df, StructType.fromDDL(TABLE_SCHEMAS[table]), table)


def require_parsable(
    source_columns: list[str], parsed_df: DataFrame, table: str
) -> None:
    """Validate untyped text files: every column must exist and every value must parse as declared.

    Files with no rows have no column names either, and pass validation.
    """
    actual_columns = {name.lower() for name in source_columns}
    if actual_columns and (
        missing := [name for name in parsed_df.columns if name not in actual_columns]
    ):
        raise SchemaError(
            f"table {table} can't be used: column {', '.join(missing)} is missing"
        )
    try:
        parsed_df.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        raise SchemaError(
            f"table {table} can't be read with its declared types"
        ) from error


def require_columns(df: DataFrame, schema: StructType, table: str) -> None:
    """Raise ``SchemaError`` naming each missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} ({expected}) is missing")
        elif actual.lower() != expected.lower():
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"table {table} can't be used: {'; '.join(errors)}")
