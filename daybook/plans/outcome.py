"""Job statuses and outcome reporting."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

log = logging.getLogger("daybook")

DONE = "done"
# There was nothing to process; the tables are unchanged.
SKIPPED = "skipped"
# A validation check failed; the live table is unchanged.
REFUSED = "refused"

# Maximum number of examples listed in findings; the job's quarantine table has the full set.
MAX_EXAMPLES = 20


@dataclass(frozen=True)
class Outcome:
    target: str
    status: str
    counts: dict[str, int]
    findings: list[str]


def report(
    target: str, status: str = DONE, findings: Iterable[str] = (), **counts: int
) -> Outcome:
    """Log an outcome and return it."""
    outcome = Outcome(target, status, counts, list(findings))
    log.info("%s %s %s", target, status, counts)
    for finding in outcome.findings:
        log.warning("%s: %s", target, finding)
    return outcome
