"""The studio's reporting settings, used as default arguments for jobs."""

from datetime import date, datetime

# Game families, upper-cased, that each daily report covers.
CHURN_FAMILIES = ("GAME 1", "GAME 2", "GAME 3", "GAME 4")
DASHBOARD_FAMILIES = ("GAME 1", "GAME 2", "GAME 3", "GAME 4", "GAME 5")
BALANCE_FAMILY = "GAME 1"
BALANCE_BLACKLIST_FAMILY = "MAHJONG"

# Inactivity longer than this many days counts as churn.
CHURN_DAYS = 7

# Each report's lookback window, in days before the report date.
CHURN_LOOKBACK_DAYS = 21
BALANCE_LOOKBACK_DAYS = 90

# Named queries use pinned dates instead of the system clock so that results are reproducible.
# They report on this date as the following nightly run would. Scheduled jobs take their own dates.
PINNED_PROCESS_DATE = date(2022, 8, 7)
PINNED_TODAY = date(2022, 8, 8)
PINNED_RUN_TIME = datetime(2022, 8, 8)

# Item transactions have been recorded since this time; earlier balances can't be reconciled.
LEDGER_START = datetime(2022, 6, 30)
