"""sparkwrangle: DataFrame operators and jobs for everyday data preparation on Spark.

Operators are plain functions that take and return DataFrames, so they chain with
``df.transform``. Jobs in ``sparkwrangle.plans`` and ``sparkwrangle.streaming``
compose them over a shop's raw feeds: loan applications, payments, clickstream,
service logs, order feed files, JSON profiles, layered settings and catalog snapshots.
"""

__version__ = "0.1.0"
