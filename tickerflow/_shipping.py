"""Send this package's Python functions to executors by value.

Pandas UDFs and ``mapInPandas`` functions defined here are pickled together with their
code, so executors run them without the package installed on their Python path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["tickerflow"])
