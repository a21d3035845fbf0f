"""Run dates and the reporting quarters that a run covers."""

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

# Environment variables that let a scheduler or test override the defaults derived from the system clock.
RUN_DATE_ENV_VAR = "QUARTERCLOSE_RUN_DATE"
PREVIOUS_CLOSE_ENV_VAR = "QUARTERCLOSE_PREVIOUS_CLOSE"
RUN_TIMESTAMP_ENV_VAR = "QUARTERCLOSE_INSTANT"

# Maximum number of quarters per block, and the lookback in years (including the run date's year) to select from.
MAX_SELECTED_PERIODS = 12
CANDIDATE_YEARS = 5

# Default years for the enriched movements and the report derived from them.
ENRICHED_YEARS = (2023, 2024, 2025)


def default_run_date() -> date:
    """Return the run date from the environment, defaulting to today."""
    return date.fromisoformat(
        os.environ.get(RUN_DATE_ENV_VAR) or date.today().isoformat()
    )


def default_previous_close(run_date: date) -> date:
    """Return the previous close date from the environment, defaulting to the end of the previous quarter."""
    return date.fromisoformat(
        os.environ.get(PREVIOUS_CLOSE_ENV_VAR)
        or previous_period_end(run_date, 3).isoformat()
    )


def default_run_timestamp() -> datetime:
    """Return the run timestamp from the environment, defaulting to the current UTC time."""
    return datetime.fromisoformat(
        os.environ.get(RUN_TIMESTAMP_ENV_VAR) or datetime.now(UTC).isoformat()
    )


def previous_period_end(as_of: date, n_months: int) -> date:
    """Return the last day before the quarter (3 months) or half-year (6 months) containing ``as_of``."""
    return date(as_of.year, as_of.month - (as_of.month - 1) % n_months, 1) - timedelta(
        days=1
    )


def periods_for_years(years: Iterable[int]) -> list[str]:
    """Return the quarters of the given years, newest first."""
    return [
        f"{quarter}T{year:04d}"
        for year in sorted(years, reverse=True)
        for quarter in (4, 3, 2, 1)
    ]


def candidate_periods(run_date: date) -> list[str]:
    """Return the quarters that a run can select from, newest first."""
    return periods_for_years(
        run_date.year - offset for offset in range(CANDIDATE_YEARS)
    )


def archive_path(period: str) -> str:
    """Return the relative path of a quarter's published ledger archive."""
    return f"{period[2:]}/{period}.zip"
