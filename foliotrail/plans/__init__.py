"""Predefined queries over a directory of tables, grouped by topic. Each takes ``(spark, data_dir)``.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. To choose the output path, call the underlying job that the query references.
"""

from datetime import date

# Default report date and default start date for measuring growth.
AS_OF = date(2022, 12, 15)
INCEPTION = date(2022, 9, 12)
