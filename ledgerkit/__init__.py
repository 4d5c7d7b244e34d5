"""ledgerkit: business-data analytics as composable Spark DataFrame jobs.

The library covers a card-payments star schema (ingestion, key audits, upserts,
reporting queries), sales analytics (seasonality, concentration, product
typology), an employee survey (profiling, cleaning, imputation, salary policy),
small scoring and ranking jobs (candidates, carts, triage, insurance pricing,
league tables, greedy routes), recorded REST fetches, and streaming variants of
the payment ingestion.

Layout:

* ``sources``    readers for tables, delimited text, JSON documents and landing lines
* ``functions``  Column -> Column helpers (text, money, dates, tokens, policies)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the complete analyses, composed from operators
* ``streaming``  Structured Streaming jobs over arriving payments
* ``jobs``       one ``(spark, data_dir)`` entry point per analysis
"""

__version__ = "0.1.0"
