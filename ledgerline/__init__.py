"""ledgerline: a Spark-native sales mart.

Three channel feeds with their own column names and date layouts are conformed
into one canonical table, cleaned into a master fact table (dated, imputed,
trimmed, deduplicated, return-free) and turned into revenue KPIs, significance
tests, dashboard tables, a nested JSON report and data-quality checks.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so the same code runs on one machine or a cluster.
"""

__version__ = "0.1.0"
