"""prlens: pull-request activity analytics on Spark.

The package turns raw pull-request landings (or replayed REST pages) into a
star schema of repositories, authors and pull requests, and computes
cycle-time, merge-rate, contributor-concentration and weekday reports from
it. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans, prunes and distributes
the work.

Subpackages:

* ``functions``  column expressions shared by all operators
* ``sources``    readers for the input tables, the REST page replay and the
                 landed raw zone
* ``operators``  staging, marts, reports, dashboard metrics, audits
* ``plans``      runnable jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
