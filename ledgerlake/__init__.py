"""ledgerlake: Bronze -> Silver -> Gold data work for a customer and card-transaction lakehouse on Spark.

Operators are plain functions over DataFrames and column names. They use the caller's session, stay lazy apart
from readers, sinks and small control values, and keep every rule a Column expression so that the work runs
inside Spark's generated code rather than in Python workers.
"""

__version__ = "0.1.0"
