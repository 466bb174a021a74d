"""Session keys and bounds. Clients report each session multiple times while it is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import PLAYER_KEYS

# Switching accounts on a device keeps the same session id, so the account is part of the key.
SESSION_KEYS = (*PLAYER_KEYS, "session_uuid")
SESSION_DATE_COL = "session_dt"
SESSION_START_COL = "session_start_dttm"
SESSION_END_COL = "session_end_dttm"


def get_session_bounds(sessions: DataFrame) -> DataFrame:
    """Return one row per session, with its earliest reported start and latest reported end."""
    return sessions.groupBy(*SESSION_KEYS).agg(
        F.min(SESSION_START_COL).alias(SESSION_START_COL),
        F.max(SESSION_END_COL).alias(SESSION_END_COL),
    )
