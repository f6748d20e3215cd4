"""Sales-warehouse pipeline on Spark DataFrames.

Landed operational tables are reduced to a raw layer, shaped into staging
models, dimensions and an order-line fact, checked, and published for SQL
analysis. Every step is a DataFrame-to-DataFrame function; reads and writes
sit at the edges.
"""
