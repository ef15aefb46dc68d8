"""Default business dates shared by the built-in queries. Jobs take their dates as arguments."""

from datetime import date

# Purchase data is complete up to the start of this date.
PURCHASES_COMPLETE_UNTIL = date(2025, 7, 1)
# The latest cutoff with a complete 12-month label window.
LAST_MATURED_CUTOFF = date(2024, 7, 1)
# The date of the next weekly scoring run.
SCORING_DATE = date(2025, 7, 6)
