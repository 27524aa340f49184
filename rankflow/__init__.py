"""rankflow: composable Spark DataFrame jobs for ranked-choice allocation,
image harvesting from stored web pages, and exact keyed sums of squares.

Every public function takes and returns DataFrames (or reads/writes paths the
caller gives), so the jobs compose with ``DataFrame.transform`` and run
unchanged from a laptop session to a large cluster.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value inside Python UDFs, so
    executors run them without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # Spark not present: nothing to ship to
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
