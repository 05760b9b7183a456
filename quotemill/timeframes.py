"""The ten price history timeframes, with their window lengths and lookback periods."""

from __future__ import annotations

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The history service's client contract: default timeframe, response length, error message and raw table name.
DEFAULT_TIMEFRAME = "1d"
HISTORY_LENGTH = 10
INVALID_TIMEFRAME = "Invalid timeframe parameter"
PRICE_TABLE = "price"


@dataclass(frozen=True)
class FixedTimeframe:
    """A timeframe served from stored bars, using epoch-aligned tumbling windows of length `seconds`."""

    name: str
    seconds: int
    look_back_windows: int = 11

    @property
    def look_back(self) -> int:
        """The lookback period in seconds: how long before now the oldest bar in a history may start."""
        return self.look_back_windows * self.seconds

    @property
    def interval(self) -> str:
        """The window length as an interval string for Spark windows, watermarks and triggers."""
        return f"{self.seconds} seconds"

    @property
    def table(self) -> str:
        """The name of the table that serves this timeframe."""
        return f"aggregated_{self.name}"


@dataclass(frozen=True)
class CalendarTimeframe:
    """A timeframe served from raw prices: the last `look_back` seconds, averaged per calendar `unit`."""

    name: str
    unit: str
    label_format: str
    look_back: int
    table: str = PRICE_TABLE


# Each window length evenly divides all longer ones, so fine bars can be rolled up into coarse ones.
FIXED_TIMEFRAMES = (
    FixedTimeframe("10s", 10),
    FixedTimeframe("1min", MINUTE),
    FixedTimeframe("5min", 5 * MINUTE, look_back_windows=10),
    FixedTimeframe("15min", 15 * MINUTE),
    FixedTimeframe("30min", 30 * MINUTE),
    FixedTimeframe("1h", HOUR),
    FixedTimeframe("1d", DAY),
    FixedTimeframe("1w", WEEK),
)
CALENDAR_TIMEFRAMES = (
    CalendarTimeframe("1m", "month", "yyyy-MM", 60 * DAY),
    CalendarTimeframe("1y", "year", "yyyy", 365 * DAY),
)
COARSE_TIMEFRAMES = tuple(
    timeframe for timeframe in FIXED_TIMEFRAMES if timeframe.seconds >= HOUR
)
TIMEFRAMES = {
    timeframe.name: timeframe for timeframe in FIXED_TIMEFRAMES + CALENDAR_TIMEFRAMES
}


def get_timeframe(name: str | None) -> FixedTimeframe | CalendarTimeframe:
    """Look up a timeframe by exact name, or return the default for None. Raises ValueError for an unknown name."""
    timeframe = TIMEFRAMES.get(DEFAULT_TIMEFRAME if name is None else name)
    if timeframe is None:
        raise ValueError(INVALID_TIMEFRAME)
    return timeframe
