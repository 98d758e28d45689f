"""Fixed dates for the predefined queries. The queries never read the system clock, so results are reproducible."""

from datetime import UTC, datetime

# The migration date.
AS_OF = datetime(2024, 2, 15, tzinfo=UTC)
# Cutoff for historical data: earlier rows form an incremental job's initial load or a model's training set.
CUTOVER = datetime(2024, 2, 1, tzinfo=UTC)
# Retry schedule for pending annotations.
RETRY_TIMES = (
    datetime(2024, 1, 20, tzinfo=UTC),
    datetime(2024, 2, 5, tzinfo=UTC),
    AS_OF,
)
