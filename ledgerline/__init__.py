"""Sales-pipeline reporting and client-intake triage as Spark jobs.

The package turns a CRM deal export with its lookup tables into dashboard
KPIs and sales analytics, and turns a client-intake sheet feed into cleaned
profile versions, rule-based estate-planning triage and checks of model
answers.  Everything is expressed with DataFrame operations so that Catalyst
prunes columns, pushes filters into the Parquet scans and plans the shuffles.

Sub-packages:

* ``functions``  column expressions (keys, dates, rounding, cleaning, JSON checks)
* ``sources``    declared-schema readers and the table/file sinks
* ``operators``  reusable relational building blocks (size-checked lookups,
                 as-of matching, hierarchy resolution, changelog reads)
* ``plans``      the jobs: KPIs, sales analytics, accounts, intake, replies
* ``streaming``  Structured Streaming forms of the intake and deal jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
