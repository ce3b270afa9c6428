"""tillroll: a retail sales lakehouse built on Spark DataFrames.

Raw operational tables (customers, products, orders, order lines, stock,
staff, run log) are copied into a raw layer with lineage columns, cleaned and
validated against declarative rules, split into valid rows and quarantine,
joined into an order-line sales fact and rolled up into a daily summary.
Reconciliation checks guard every step, and audits, profiles and analytic
reports run over the same tables.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst can push filters into the Parquet
scans, prune columns and pick join strategies at run time.
"""

__version__ = "0.1.0"
