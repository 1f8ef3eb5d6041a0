"""Reference dates and timestamps that the predefined queries pass to the jobs.

Every job takes its times as parameters; only the ``queries`` modules use these. All times are UTC.
"""

from datetime import date, datetime

AS_OF = datetime(2024, 7, 1)

# Exclusive arrival-time cutoffs for the initial load in queries that then merge into the table.
FIRST_BUILD = datetime(2024, 6, 1)
FIRST_FACTS_BUILD = date(2024, 6, 28)
FIRST_COUNTS_BUILD = datetime(2024, 6, 30, 12)

# Timestamps of runs before the final one when updating user metrics incrementally by arrival time.
ARRIVAL_RUNS = (datetime(2024, 5, 1), FIRST_BUILD)

LAST_WEEK_START = datetime(2024, 6, 24)
HISTORY_START = date(2024, 6, 18)

# Models are trained only on events before this cutoff.
TRAINING_END = datetime(2024, 6, 17)
