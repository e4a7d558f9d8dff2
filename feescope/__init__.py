"""Price analytics for money transfers on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
cost models, ``sources`` readers and writers, ``streaming`` the incremental versions, and
``plans`` the runnable jobs that apply them to a directory of tables.
"""

__version__ = "0.1.0"
