"""tillroll: customer analytics and segmentation on retail invoice logs, built on Spark.

The library audits and cleans a raw invoice-line log, derives seven behaviour
features per customer, answers revenue reports, builds the tables behind
exploratory charts, clusters customers with k-means and names the clusters as
business segments.  Every step is a DataFrame or Spark SQL job, so the same code
runs on a laptop session and on a cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions this package hands to Python tasks (file decoders, distance kernels)
# are shipped by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
