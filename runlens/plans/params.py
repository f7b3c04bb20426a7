"""Parameters of the standard searches and reports.

These are the values the log team's saved searches use; every job takes
them as arguments, so other ranges and lists work the same way.
"""

from datetime import datetime, timezone

UTC = timezone.utc

# The ten-minute window of save time that the ranking search examines
# (both bounds inclusive, whole seconds).
RANK_RANGE = (datetime(2021, 3, 30, 0, 20, 0, tzinfo=UTC), datetime(2021, 3, 30, 0, 29, 59, tzinfo=UTC))

# Client addresses the newest-logs search leaves out.
EXCLUDED_CLIENTS = ["192.168.0.1", "127.0.0.1"]

# Run files searched by the exact-value filter.
TERMS_FILES = ["/srv/batch/ops/nightly_rollup.sh", "/SRV/BATCH/OPS/NIGHTLY_ROLLUP.SH"]

# Run titles left out by the exclusion filter.
MUST_NOT_TITLES = ["error", "timeout"]

# Start of the rule snapshot; the change feed applies after it.
RULES_SNAPSHOT_TIME = datetime(2021, 3, 1, 0, 0, 0, tzinfo=UTC)

# Retention cut-off: stored logs saved before it are purged.
PURGE_BEFORE = datetime(2021, 3, 8, 0, 0, 0, tzinfo=UTC)

# Moment at which run files are checked for having stopped.
STALE_AS_OF = datetime(2021, 4, 1, 0, 0, 0, tzinfo=UTC)
STALE_AFTER_HOURS = 24

# Quiet periods between runs of a file longer than this are reported.
RUN_GAP_SECONDS = 6 * 3600

# A run saved, or a record delivered, more than this after it ran is late.
LATE_SECONDS = 3600

# Runs that take this long are checked for what else ran.
LONG_RUN_SECONDS = 600

TOP_SIZE = 10
LIMIT_SIZE = 25
PAGE_SIZE = 10
PAGE_NUMBER = 3
PER_FILE_TOP = 3
