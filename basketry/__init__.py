"""basketry: incremental analytics on retail invoice lines, built on Spark.

Raw invoice batches are validated column by column, rejected lines go to an
audit log with the reasons they failed, clean lines go to a clean log and are
folded into two running tables (units per customer, product and country; a
product catalog), and the two tables are joined into a sales report. Every
step is a DataFrame-to-DataFrame function; I/O lives at the edges.
"""

__all__ = ["schemas"]
