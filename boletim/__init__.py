"""Gradebook analytics on Spark.

The package loads grade feeds (JSON documents), course weight files and manual
corrections (CSV lines) into keyed gradebook tables, scores every student's
courses with the make-up exam rule, and builds reports, audits and histories on
top of those scores. Every operator is a ``DataFrame -> DataFrame`` function so
that Spark plans, partitions and shuffles the work; nothing is collected to the
driver.

Layout:

* ``boletim.sources``    readers of the raw tables and files
* ``boletim.functions``  column expressions (conversions, text formatting)
* ``boletim.operators``  keyed merges, scoring, reports, audits, statistics
* ``boletim.plans``      multi-step jobs: load replay, snapshot store, histories
* ``boletim.streaming``  Structured Streaming variants of the loaders
* ``boletim.jobs``       one ``(spark, tables_dir)`` function per named job
"""

from boletim.policy import GradingPolicy, DEFAULT_POLICY

__all__ = ["GradingPolicy", "DEFAULT_POLICY"]
