"""tremor: incremental analytics on time-stamped, geolocated seismic events with PySpark.

The library turns paged GeoJSON feed responses into a day-partitioned raw layer where only
strictly newer revisions replace stored rows, rebuilds a daily magnitude-bucket model for any
date window, and answers analyst questions over both layers. Everything is expressed with the
DataFrame API so that Catalyst prunes columns and partitions, pushes filters into the Parquet
scan and plans partial aggregation before every shuffle.

Subpackages:

* ``functions`` - column expressions (UTC day, epoch conversion, buckets, rounding).
* ``sources``   - table readers and the feed page decoder.
* ``operators`` - DataFrame -> DataFrame transforms (flatten, scope, merge, rollup, analytics).
* ``plans``     - runnable jobs and reports; each takes ``(spark, root)`` plus parameters.
* ``streaming`` - Structured Streaming versions of the merge and the daily counts.
"""

__version__ = "0.1.0"
