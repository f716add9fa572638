"""Regional flood risk analytics on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``operators``: generic DataFrame transformations for entity-by-period (panel) data.
- ``sources``: readers, API connectors and table writers.
- ``plans``: flood domain tables and the jobs that publish them.
- ``streaming``: the same tables, updated incrementally from streams.
- ``queries``: each result exposed as a function of a Spark session and an input directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
