"""Spark jobs for a shared-workshop booking system.

The package turns the data work of a workshop that runs a 3D-print queue, a CNC
queue and 15-minute machine slots into set-at-a-time Spark DataFrame jobs:
reports, calendar grids, validation and admission of submissions, state
changes driven by command logs, start-up migration of legacy rows, file
retention and rate-limit audits.

Layout:

* ``bookflow.sources``   typed table loading, file listings, exports (sinks)
* ``bookflow.functions`` column expressions shared by the jobs (text, time, calendar)
* ``bookflow.operators`` one module per family of DataFrame -> DataFrame operators
* ``bookflow.plans``     multi-step jobs composed from the operators
* ``bookflow.streaming`` Structured Streaming forms of the log-driven jobs
* ``bookflow.jobs``      one function per named job, taking ``(spark, tables_dir)``
"""

__all__ = ["jobs"]
