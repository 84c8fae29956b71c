"""tutorflow: Spark jobs for an online course platform.

The package turns the platform's raw tables (learners, cohorts, the
enrollment change feed, attendance registers, homework submissions,
payments, exchange rates and the app click stream) into clean tables
and reports.  Every job is a DataFrame plan that Spark optimizes and
distributes; Python runs only inside Arrow-batched helpers.

Layout:

* ``sources``   declared schemas, table readers, file round trips and
  partitioned writers.
* ``functions`` column expressions shared by many jobs (UTC dates,
  currency codes, text normalization, JSON fields).
* ``operators`` reusable relational building blocks: first-copy
  de-duplication, change-feed merge, as-of and binned range joins,
  overlap pairs, chain following and skew-safe neighbour windows.
* ``plans``     the platform's batch jobs, one function per job.
* ``streaming`` the Structured Streaming jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
