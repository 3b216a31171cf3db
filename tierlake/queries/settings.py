"""Date settings for the predefined queries. The underlying jobs accept arbitrary dates."""

from datetime import date

from tierlake.functions.dates import Period

# Landing date range of the recorded events.
EVENT_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))

# Date range covered by the stored history.
HISTORY_PERIOD = Period(date(2021, 1, 1), date(2023, 6, 30))

# Cutoff dates that split the pending landing files into three drops.
DROP_CUTOFFS = (date(2025, 2, 1), date(2025, 3, 1))

# Cutoff dates that split the recorded events into three streaming batches.
STREAM_CUTOFFS = (date(2024, 1, 1), date(2024, 7, 1))
