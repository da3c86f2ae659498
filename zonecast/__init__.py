"""zonecast: hourly taxi pickup demand datasets, built as Spark jobs.

The package turns raw, timestamped trip records into forecasting datasets:
clean the feed, count pickups per zone and clock hour, add calendar, lag,
trailing-mean and zone-level features, cut the result chronologically into
train / validation / test, and report on every stage.  Every transform is a
lazy ``DataFrame -> DataFrame`` function, so Catalyst plans the work and the
same code runs on a laptop or a cluster.

Subpackages
-----------
functions   column expressions (wall-clock time math, text normalisation)
sources     readers, schema checks and atomically committed tables
operators   the transforms: cleaning, demand, features, splits, reports, ...
plans       the batch jobs that read, transform and store tables
streaming   Structured Streaming jobs over a landing feed of trip files
"""

from zonecast.config import DemandConfig, DEFAULT_CONFIG

__all__ = ["DemandConfig", "DEFAULT_CONFIG"]
