"""tracksmith: GPS trajectory analytics on Spark.

Raw track lines (``*.plt`` rows) and trip label lines (``labels.txt`` rows) go
in; validated points, trip intervals, moving segments and per-user, per-mode
reports come out.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own column expressions, so Catalyst can push filters and
prune columns and the work runs on the executors, never on the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
