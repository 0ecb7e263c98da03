"""cargoledger: freight-charge consolidation and container cost allocation on Spark.

Charge lines from billing exports are joined to shipment listings, split across
each shipment's containers to the exact cent, reconciled against the source and
rolled up into report tables.  Every operator is a plain ``DataFrame -> DataFrame``
function; the jobs in :mod:`cargoledger.plans` chain them end to end.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's worker-side functions by value.

    The few operators that run Python on the executors (file decoders, partition
    numbering) then work on clusters where the package is installed only on the
    driver, as with functions defined in a driver script.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
