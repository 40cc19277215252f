"""loadwright: contract-driven loading of daily weather and EUR reference rates on Spark.

A *contract* declares a dataset's business keys, attributes and measures. From it the
library flattens landed API payloads, casts and validates rows, stamps lineage, stages
and merges them into warehouse tables (or exports CSV / JDBC), keeps a calendar
dimension current and appends an audit trail -- all as DataFrame plans.
"""

__all__ = ["contracts"]
