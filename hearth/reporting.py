"""Side reports of the jobs (skipped series, existing row counts).

Reports go to the ``hearth`` logger. Only small aggregates reach the
driver: a count and a bounded sample of keys for the message.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("hearth")

# Keys shown in a report message; the count is always exact.
REPORT_SAMPLE = 20


def report_keys(keys: DataFrame, what: str) -> int:
    """Logs how many keys a step skipped, with a few of them."""
    n = keys.count()
    if n:
        sample = [tuple(r) for r in keys.limit(REPORT_SAMPLE).collect()]
        log.warning("%s: %d (for example %s)", what, n, sample)
    return n
