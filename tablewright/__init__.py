"""tablewright: table preparation, profiling, testing and clustering on Spark.

Operators are pure functions ``op(df, ...) -> DataFrame`` that compose with
``DataFrame.transform``. Everything runs as Spark SQL plans (plus MLlib for
k-means); only results bounded by the number of columns, groups of a fixed
code list, or k are ever brought to the driver.

Subpackages:

- ``functions``: column expressions (missing values, safe ratios, labels, hashing,
  p-values).
- ``operators``: table operators (relational, profiling, cleaning, features,
  sampling, statistics, clustering, chart aggregates, reshaping).
- ``sources``: readers and writers (Parquet tables, CSV, JDBC, snapshots,
  versioned tables).
- ``plans``: end-to-end jobs for the property, shopper and flower workloads.
- ``streaming``: Structured Streaming jobs over arriving sale records.
"""

__version__ = "0.1.0"
