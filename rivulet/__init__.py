"""rivulet: keyed event analytics on Spark.

Batch and Structured Streaming jobs for temperature sensors, road cameras and
free text: ingestion with quarantine, routing, rolling and windowed aggregates,
event time with watermarks and allowed lateness, stateful alerts, changelogs,
user-defined functions, and sinks for files, message queues, JDBC tables,
key-value hashes and search indexes.

Every operator is a plain function from DataFrame to DataFrame built on the
DataFrame API, so Catalyst plans it and Spark distributes it.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and map functions defined here then run on executors that do
    not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
