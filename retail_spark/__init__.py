"""Whole-table Spark jobs for a grocery store's data.

The store keeps products, suppliers, customers, staff, carriers, orders,
order lines, stock receipts and promotions. Its routines answer one key or
one request at a time; this package computes the same answers for every key,
or for a whole table of requests, as one Spark job built from DataFrame
operations that Catalyst can optimise.

Layout:

- ``sources``: declared schemas, table readers and versioned table writers.
- ``functions``: column expressions shared by the jobs (clamping, text
  length, status and gender rules, promotional price arithmetic).
- ``operators``: pure DataFrame-to-DataFrame jobs, grouped by domain.
- ``plans``: entry points that read a table folder and run one operator.
- ``streaming``: Structured Streaming versions of the feed-driven jobs.
"""

DEFAULT_AS_OF = "2025-03-27"
