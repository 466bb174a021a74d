"""Parse date arguments for scheduled jobs. Reports never read the system clock directly."""

from datetime import date, datetime, timedelta

DateArgument = date | str | None


def parse_date(value: DateArgument) -> date | None:
    """Parse a date or ISO date string. Schedulers pass the string ``null`` for an unset date."""
    if isinstance(value, datetime):
        return value.date()
    if value is None or isinstance(value, date):
        return value
    if value.strip().lower() == "null":
        return None
    try:
        return date.fromisoformat(value.strip())
    except ValueError:
        raise ValueError(
            f"expected a date like 2022-08-07 or 'null', got {value!r}"
        ) from None


def resolve_today(value: DateArgument) -> date:
    """Return the given date, defaulting to today."""
    return parse_date(value) or date.today()


def resolve_process_date(value: DateArgument) -> date:
    """Return the given date, defaulting to yesterday (the last complete day)."""
    return parse_date(value) or date.today() - timedelta(days=1)
