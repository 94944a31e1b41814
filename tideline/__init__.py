"""tideline: batch and streaming jobs over sensor readings and text lines, built on Spark.

Every operator is a plain function from DataFrame to DataFrame (or to a dict of
DataFrames for multi-output steps), composed with ``DataFrame.transform``.
Planning, scheduling and state storage are left to Spark.

The Python functions this package hands to executors (pandas steps, state
functions, writers) are pickled by value, so jobs run on executors where the
package is not installed; installing it there (or ``--py-files``) works too.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
