"""Column expressions for a round's result, content class and game-specific statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.conditions import first_match, holds
from playtally.functions.text import finite_number, sum_serialized_list

WIN = "win"

# Attempt counts at or above this limit are treated as invalid.
ATTEMPT_LIMIT = 200

# Inclusive level order range of the main path, and the two content classes.
MAIN_PATH_ORDER_RANGE = (1, 100000)
MAIN_CONTENT = "Main Content"
SIDE_CONTENT = "Side Content"

# Buckets for the moves remaining at the end of a round: (min, max, label).
MOVES_BUCKETS = (
    (0, 0, "0"),
    (1, 1, "1"),
    (2, 2, "2"),
    (3, 3, "3"),
    (4, 5, "4-5"),
    (6, 10, "6-10"),
)
MOVES_UNKNOWN = "Not Informed"
MOVES_OTHER = "11+"

# The round_end_map key that each family uses to report cleared items, either as a single count or
# as a list of per-move counts.
CLEARED_COUNT_KEYS = {"GAME 1": "explosiveness", "GAME 4": "pieces_cleared"}
CLEARED_LIST_KEYS = {"GAME 2": "exploded", "GAME 3": "items_cleared_per_move"}


def is_win(result: Column | None = None) -> Column:
    """Check whether the result (default: ``round_result_cd``) is exactly ``win``. Never null."""
    return holds((F.col("round_result_cd") if result is None else result) == WIN)


def attempts_to_win(
    result: Column, attempt: Column, limit: int = ATTEMPT_LIMIT
) -> Column:
    """Return the attempt count for a win, or 0 for other results and invalid counts."""
    return F.when(is_win(result) & (attempt < limit), attempt).otherwise(0)


def resolve_level_order(lookup_order: Column, reported_order: Column) -> Column:
    """Return a level's lookup order, falling back to the possibly stale client-reported order."""
    return F.coalesce(lookup_order, reported_order)


def is_on_main_path(lookup_order: Column) -> Column:
    """Check whether a lookup order is within the main path range."""
    return lookup_order.between(*MAIN_PATH_ORDER_RANGE)


def content_class(lookup_order: Column) -> Column:
    """Classify a level as main content if it is on the main path, otherwise as side content.

    Levels missing from the lookup are side content.
    """
    return F.when(is_on_main_path(lookup_order), MAIN_CONTENT).otherwise(SIDE_CONTENT)


def dashboard_content_class(lookup_order: Column) -> Column:
    """Return ``content_class`` for the level dashboard; null for orders below the main path."""
    return F.when(
        ~holds(lookup_order < MAIN_PATH_ORDER_RANGE[0]), content_class(lookup_order)
    )


def moves_bucket(moves: Column) -> Column:
    """Bucket the remaining moves. Out-of-range values, including negatives, map to ``11+``."""
    buckets = [(moves.between(low, high), label) for low, high, label in MOVES_BUCKETS]
    return first_match([(moves.isNull(), MOVES_UNKNOWN), *buckets], MOVES_OTHER)


def get_round_statistic(end_map: Column, key: str) -> Column:
    """Look up a value in a round's statistics map, returning null if the key is missing."""
    return F.try_element_at(end_map, F.lit(key))


def _get_statistic_by_family(
    family: Column, end_map: Column, keys: dict[str, str]
) -> Column:
    return first_match(
        (F.upper(family) == name, get_round_statistic(end_map, key))
        for name, key in keys.items()
    )


def cleared_per_move_text(family: Column, end_map: Column) -> Column:
    """Return the serialized list of items cleared per move, for families that report one."""
    return _get_statistic_by_family(family, end_map, CLEARED_LIST_KEYS)


def items_cleared(family: Column, end_map: Column) -> Column:
    """Return the total items cleared in a round, from the family's count or per-move list."""
    return F.coalesce(
        finite_number(_get_statistic_by_family(family, end_map, CLEARED_COUNT_KEYS)),
        sum_serialized_list(cleared_per_move_text(family, end_map)),
    )


def reshuffle_count(end_map: Column) -> Column:
    """Return the number of board reshuffles. Games omit the key when the count is 0."""
    return finite_number(
        F.coalesce(get_round_statistic(end_map, "shuffle"), F.lit("0"))
    )


def frame_rate_text(end_map: Column) -> Column:
    """Return the raw frame rate from ``avg_fps``, falling back to ``fps`` for older clients."""
    return F.coalesce(
        get_round_statistic(end_map, "avg_fps"), get_round_statistic(end_map, "fps")
    )


def mean_fps(end_map: Column) -> Column:
    """Parse the reported frame rate as a number."""
    return finite_number(frame_rate_text(end_map))


def duration_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounded half up to three decimal places."""
    return F.round(milliseconds / 60_000, 3)
