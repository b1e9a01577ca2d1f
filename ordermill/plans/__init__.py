"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file next to each job defines the same result in DuckDB SQL.
"""

from datetime import date

# Results never depend on the run date. These defaults match the source data, whose history ends in
# February 2025 with incremental loads up to May; scheduled runs pass their own dates.
AS_OF = date(2025, 3, 1)
AS_OF_AFTER_LOADS = date(2025, 6, 1)
PREDICTION_CUTOFF = date(2024, 3, 1)
FORECAST_START = date(2025, 2, 1)

SEED = 42
