"""ledgerflow: a Spark-native transaction-monitoring lake.

Lands card and transfer events and FX rate files, types, deduplicates and flags
transactions, tracks account history with change data capture and Type 2
history, and builds fact tables, daily summaries, dashboard measures and
data-quality checks. Every operator is a ``DataFrame -> DataFrame`` function
or a Structured Streaming job; the ``plans`` package wires them into jobs.
"""

__version__ = "0.1.0"
