"""Column functions and small helpers used by the jobs.

The Python code that runs inside tasks (the schema-JSON UDFs and the schema
comparison they share with the writer) is shipped by value with each task,
so executors need only PySpark, not this package.
"""

from pyspark import cloudpickle

import tablewright.operators.contracts as _contracts

cloudpickle.register_pickle_by_value(_contracts)
