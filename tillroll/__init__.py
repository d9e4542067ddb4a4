"""tillroll: daily sales reporting for a retail chain, written as Spark jobs.

The package computes orders, units and gross sales per day, branch and sales
rep, either straight from the order tables or from a stored daily summary that
is refreshed one date range at a time. Around those reports it provides
validated loads, data-quality checks, seed generators and read-optimised
Parquet layouts.

Layout:

- ``schemas``: declared table schemas and constraints.
- ``sources``: table readers and the storage helpers used by writing jobs.
- ``functions``: column expressions shared by the jobs.
- ``operators``: reusable DataFrame operators (current order versions, line
  totals, dimension joins, identity assignment, the keyed merge, checks).
- ``plans``: the jobs themselves (reports, summary refresh, loads, layouts,
  audits, generators).
- ``streaming``: the continuous summary refresh.
- ``jobs``: each job run over a folder of tables with default parameters.
"""

__all__ = ["schemas"]
