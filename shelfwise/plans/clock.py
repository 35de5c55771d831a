"""The instant a batch run acts at.

Jobs stamp rows and compute windows from one ``now`` per run, never from the
wall clock inside a plan, so a replayed run gives the same rows. The default
is the reporting instant of the current snapshot; pass ``now`` to override.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    return now or DEFAULT_RUN_TIME
