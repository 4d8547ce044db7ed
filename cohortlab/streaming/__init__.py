"""Streaming jobs that incrementally update stored tables.

Each job processes the data that has arrived since its last run with the same ``out_dir`` and
returns the stored result. ``every`` keeps it running at that trigger interval, and
``files_per_batch`` limits the micro-batch size. Results do not depend on row order or on
micro-batch boundaries.
"""

from cohortlab.streaming.ingest import stream_event_ingest
from cohortlab.streaming.monitors import (
    stream_arm_activity,
    stream_dispatch_hourly,
    stream_purchase_attribution,
)
from cohortlab.streaming.state import stream_bot_rating_pairs, stream_mandate_state

__all__ = [
    "stream_arm_activity",
    "stream_bot_rating_pairs",
    "stream_dispatch_hourly",
    "stream_event_ingest",
    "stream_mandate_state",
    "stream_purchase_attribution",
]
