"""laneshift: keyed event-stream analytics on Spark.

Time and count windows, late-data handling, lookups against changing
dimensions, per-key state, sequence patterns, and ready-made road-traffic
monitoring jobs, all expressed as DataFrame plans that run the same way on
a laptop and on a large cluster.
"""

from laneshift.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
