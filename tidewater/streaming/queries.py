"""Streaming queries that run side by side, each started, stopped and restarted alone.

Every query has its own checkpoint, so one that stops or fails resumes where it was
while the others go on.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from threading import Event

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

POLL_SECONDS = 0.2
