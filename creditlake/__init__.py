"""creditlake: retail card-bank analytics on Spark.

The package turns the bank's raw feeds (branches, customers, card transactions,
loan-service responses and account change requests) into cleaned tables,
account operations, spending reports, loan statistics and data-quality checks.
Every operator is a plain function over DataFrames or Columns; nothing prompts,
prints or collects, so each result can be written, joined or shown by the caller.

Layout:

- ``functions``: Column expressions (name case, phone layout, date keys, rules).
- ``sources``: declared feed schemas and readers for Parquet, JSON Lines,
  HTTP and JDBC.
- ``operators``: DataFrame-to-DataFrame operators (cleaning, account
  operations, reports, loans, quality, customer versions and edits).
- ``plans``: runnable jobs that read the feeds from a folder, run operators and
  write tables.
- ``streaming``: Structured Streaming versions of the transaction jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
