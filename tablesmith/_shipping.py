"""Ship Python task code with the job.

Modules whose functions run inside Spark tasks (pandas UDFs, grouped-map
functions) register here so their functions are pickled by value.  Executors
then need only PySpark, NumPy and pandas, not an installed copy of this
package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
