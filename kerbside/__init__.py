"""kerbside: bus-network reliability analytics on PySpark.

The library turns a log of arrival-prediction snapshots (one JSON answer per
stop per poll run) and the network reference datasets into reliability facts:
which predictions belong to the same bus, whether each bus arrived or
vanished, how wrong the predictions were, and how regular the service was
against its timetable.  Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions, so Catalyst plans the whole chain.
"""

from kerbside.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
