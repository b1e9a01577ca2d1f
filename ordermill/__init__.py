"""Order cleaning and customer analytics for a deals marketplace, on Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` reads and writes tables, and ``plans`` and ``streaming`` combine them
into jobs that take a session and a data directory.
"""

__version__ = "0.1.0"
