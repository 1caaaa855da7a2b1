"""emberlake: satellite hot-spot detections from landed CSV files to lake, fact and reports.

Layers, each a set of plain functions over Spark DataFrames:

* ``functions`` - Column expressions: HHMM times, UTC timestamps, type labels,
  country names, temperatures, pixel area and paths.
* ``sources`` - landed files, CSV text parsing, the lookup seed and the work lists.
* ``operators`` - cleaning, staging, dimension and fact, lake layout, reports and
  data-quality checks.
* ``plans`` - runnable jobs: extract, transform, model builds and reports.
* ``streaming`` - incremental ingest of newly landed files.
"""

__version__ = "0.1.0"
