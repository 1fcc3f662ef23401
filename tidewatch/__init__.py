"""tidewatch: close-encounter and collision detection over AIS ship position reports on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions (``tidewatch.operators``), composed into
runnable jobs over a folder of tables (``tidewatch.plans``) and streaming jobs
(``tidewatch.streaming``). Thresholds live in ``tidewatch.config``.
"""

__version__ = "0.1.0"
