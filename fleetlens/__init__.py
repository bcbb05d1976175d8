"""fleetlens: Spark-native analytics for environmental sensor telemetry.

The package turns broker records, relay text lines and raw register frames
from a fleet of sensor devices into typed, calibrated readings, then computes
sliding-window statistics, trailing means, threshold transitions and
consecutive-event alerts, and shapes the results into broker records.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and keep the work inside whole-stage code generation. The few operators whose
semantics are an ordered recurrence run as Arrow-batched pandas functions on
executors, over groups that are bounded in time.

Subpackages:

* ``functions``  column-expression helpers (number grammar, rounding, bytes)
* ``sources``    table readers, broker-log selection, stream readers and sinks
* ``operators``  the transformations (ingest, windows, sequences, outputs, ...)
* ``streaming``  Structured Streaming forms of the stateful operators
* ``plans``      named queries and whole jobs over a folder of tables
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas functions, stream
# state functions, partition printers) travel by value, so executors do not
# need the package installed on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
