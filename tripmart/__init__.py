"""tripmart: validate a month of taxi trips and build demand, zone and payment marts on Spark.

The package is a set of functions from DataFrames to DataFrames, arranged by role:

* ``functions`` - column helpers: exact cent arithmetic, calendar fields, payment labels.
* ``sources``   - readers with declared layouts, writers, and the job workspace.
* ``operators`` - quality rules and profiles, the validated/rejected split, the three
  aggregate tables and the reports built on them.
* ``plans``     - whole jobs: the monthly build, the incremental month load, CSV export,
  and one runnable job per report over a folder of input tables.
* ``streaming`` - the split and the hourly table kept current over a file stream.

Everything runs as built-in Spark SQL expressions, so Catalyst prunes columns, pushes
filters into the Parquet scan and keeps the work inside whole-stage code generation.
"""

from tripmart.config import MonthConfig, Period

__all__ = ["MonthConfig", "Period"]
