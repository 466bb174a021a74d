"""Input tables for the level dashboard, filtered to its dates and apps."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.entities.lookups import get_family_apps, filter_by_apps
from playtally.entities.rounds import ROUND_DATE_COL
from playtally.entities.sessions import SESSION_DATE_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.operators.joins import union_by_name
from playtally.plans.gameplay.facts import (
    distinct_round_facts,
    filter_to_dates,
    with_dashboard_level,
)
from playtally.plans.items.catalog import item_catalog, item_usage
from playtally.settings import DASHBOARD_FAMILIES
from playtally.sources.telemetry import Source

# Optional input with the same schema as ``rounds``, used to count players per level.
VISITS = "level_visits"
REQUIRED_INPUTS = (
    "rounds",
    "sessions",
    "game_activity",
    "games",
    "levels",
    "game_resources",
)


@dataclass(frozen=True)
class DashboardInputs:
    """Reads inputs for ``dates`` (default: all), filtering apps by their family in ``games``.

    Inputs are read from ``data_dir`` unless overridden in ``sources``.
    """

    spark: SparkSession
    data_dir: str | None
    dates: Sequence[date] | None = None
    families: Sequence[str] = DASHBOARD_FAMILIES
    sources: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.sources) - {*REQUIRED_INPUTS, VISITS}:
            raise ValueError(
                f"the dashboard has no input named {', '.join(sorted(unknown))}"
            )
        if self.data_dir is None and (
            missing := set(REQUIRED_INPUTS) - set(self.sources)
        ):
            raise ValueError(
                f"without a data folder, name a source for {sorted(missing)}"
            )

    def check(self, *names: str) -> None:
        """Validate the named inputs (default: all), raising ``SchemaError`` on a bad schema."""
        names = names or dict.fromkeys([*REQUIRED_INPUTS, *self.sources])
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(self._check, names))

    def rounds(self) -> DataFrame:
        """Read the raw rounds in scope."""
        return self._in_scope("rounds", ROUND_DATE_COL)

    def sessions(self) -> DataFrame:
        """Read the session reports in scope."""
        return self._in_scope("sessions", SESSION_DATE_COL)

    def levels(self) -> DataFrame:
        """Read the level lookup table."""
        return self._table("levels")

    def facts(self) -> DataFrame:
        """Build deduplicated facts for the rounds in scope."""
        return distinct_round_facts(self.rounds(), self.levels())

    def usage(self) -> DataFrame:
        """Return the in-scope usage events for items in the item catalog."""
        catalog = item_catalog(self._table("game_resources"))
        return item_usage(self._in_scope("game_activity", ACTIVITY_DATE_COL), catalog)

    def visits(self) -> DataFrame | None:
        """Return the visits in scope with level columns, or ``None`` if no source is configured."""
        if VISITS not in self.sources:
            return None
        return with_dashboard_level(
            self._in_scope(VISITS, ROUND_DATE_COL), self.levels()
        )

    def n_rows(self) -> int:
        """Count the dated inputs' rows for ``dates`` across all apps, reading only date columns."""
        date_cols = {
            "rounds": ROUND_DATE_COL,
            "sessions": SESSION_DATE_COL,
            "game_activity": ACTIVITY_DATE_COL,
        }
        if VISITS in self.sources:
            date_cols[VISITS] = ROUND_DATE_COL
        return union_by_name(
            *(
                self._dated(name, date_col).select()
                for name, date_col in date_cols.items()
            )
        ).count()

    def _check(self, name: str) -> None:
        self._source(name).check(self.spark, _resolve_schema_name(name))

    def _source(self, name: str) -> Source:
        return self.sources.get(name) or Source.in_folder(self.data_dir, name)

    def _table(self, name: str) -> DataFrame:
        return self._source(name).read(self.spark, _resolve_schema_name(name))

    def _dated(self, name: str, date_col: str) -> DataFrame:
        df = self._table(name)
        return df if self.dates is None else filter_to_dates(df, date_col, self.dates)

    def _in_scope(self, name: str, date_col: str) -> DataFrame:
        apps = get_family_apps(self._table("games"), self.families)
        return filter_by_apps(self._dated(name, date_col), apps)


def _resolve_schema_name(name: str) -> str:
    return "rounds" if name == VISITS else name
