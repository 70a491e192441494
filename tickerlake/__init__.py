"""Spark pipelines that ingest daily stock price archives and publish history and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so that this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
