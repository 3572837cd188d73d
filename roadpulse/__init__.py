"""roadpulse: road-sensor telemetry analytics on Spark.

The library turns raw telemetry (CSV lines or landed topic records) into
per-sensor 28-second windows, scores each window with a recurrent classifier
into a congestion label, publishes the predictions as keyed messages and
date-partitioned files, and joins the newest label of each sensor to merged
road geometry for a coloured road-status map.  The same DataFrame functions
serve batch tables and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# Python UDF code of this package is shipped to executors inside the task, so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
