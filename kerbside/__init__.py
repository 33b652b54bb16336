"""kerbside: a Spark-native dimensional warehouse for food-truck sales.

Raw source tables are cleaned into staging snapshots, merged into slowly
changing dimensions and an order-line fact, and summarised into monthly
sales reports.  Every step is a function from DataFrames to DataFrames built
from Spark SQL built-ins, so Catalyst plans and distributes all of the work.

Subpackages:

* ``functions`` -- column expressions: cleansing casts, JSON flags, masks,
  exact percentages and change predicates.
* ``sources`` -- raw table schemas and readers for CSV, JSON and Parquet.
* ``operators`` -- staging, surrogate keys, dimension and fact loads,
  reports and data-quality checks.
* ``plans`` -- the assembled daily jobs and ready-made queries.
* ``streaming`` -- the file-stream form of the order ingest.
"""

from kerbside.spec import Column, TableSpec

__all__ = ["Column", "TableSpec"]
