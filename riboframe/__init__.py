"""riboframe: Spark DataFrame operators for mRNA transcript features and
translational-efficiency models.

The package turns a sheet of transcripts (5'UTR + CDS + 3'UTR sequences with
measured log translational efficiency under two depletion conditions) into
numeric sequence features, audits and merges them into one feature matrix,
fits and cross-validates ridge, elastic-net and boosted-tree models of the
response, and analyses the logs that model runs leave behind.

Layout:

* ``sources``   -- typed readers and writers for the transcript sheet and run logs.
* ``functions`` -- column expressions and Arrow kernels used by the operators.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs that read tables from a folder and return results.
* ``streaming`` -- Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package travel to Python workers by value, so
# executors need no separate installation of it.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
