"""Satellite position telemetry on Apache Spark: ingest, archive, serving tables and analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's few Python UDFs by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
