"""Default parameter values for the named queries."""

from datetime import date, datetime, timezone

# The as-of time for history and retention queries.
REPORT_TIME = datetime(2024, 4, 7, 18, tzinfo=timezone.utc)
# The time at which a replayed stream is stopped and restarted.
RESTART_TIME = datetime(2024, 3, 27, 12, 20, tzinfo=timezone.utc)
# The first day of the test set; models are trained on earlier days.
FIRST_TEST_DAY = date(2024, 1, 1)
# The benchmark asset for cross-asset comparisons.
LEADING_ASSET = "Zorvanite"
# The time zone of a collector that writes local timestamps instead of UTC.
COLLECTOR_ZONE = "Europe/Paris"
