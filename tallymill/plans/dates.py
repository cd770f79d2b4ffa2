"""Default dates shared by several named queries. Query arguments can override them."""

from tallymill.functions.times import Period, utc

AS_OF = utc(2024, 1, 20, 12)
LAST_MONTH = Period.month(2023, 12)
LAST_QUARTER = Period(utc(2023, 10), utc(2024, 1))
DAILY_HISTORY = Period(utc(2023, 10), utc(2024, 1, 22))
