"""Validation rules for raw rounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_END_COL,
    ROUND_START_COL,
    deduplicate_full_rounds,
)
from playtally.functions.conditions import holds
from playtally.functions.rounds import ATTEMPT_LIMIT


def _build_violation_conditions() -> dict[str, Column]:
    """Map rule names to violation conditions, in reporting order. A null condition passes."""
    return {
        "no_account": F.col(ACCOUNT_COL).isNull(),
        "no_session": F.col("session_uuid").isNull(),
        "no_level": ~holds(F.trim("room_stc.name") != ""),
        "unknown_app": F.col("listed_app").isNull(),
        "ends_before_start": F.col(ROUND_END_COL) < F.col(ROUND_START_COL),
        "attempt_outlier": F.col("attempt_num") >= ATTEMPT_LIMIT,
        "negative_moves": F.least("round_moves_stc.remaining", "round_moves_stc.used")
        < 0,
    }


def check_rounds(rounds: DataFrame, games: DataFrame) -> DataFrame:
    """Deduplicate full round records and add failure ``reasons`` and a ``deliveries`` count."""
    known_apps = games.select(F.col(APP).alias("listed_app")).distinct()
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_violation_conditions().items()
        )
    )
    return (
        deduplicate_full_rounds(rounds)
        .join(known_apps, F.col(APP) == F.col("listed_app"), "left")
        .select(
            *rounds.columns, F.nullif(reasons, F.lit("")).alias("reasons"), "deliveries"
        )
    )
