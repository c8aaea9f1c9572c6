"""recordgate: trusted, auditable analytical tables from raw record extracts, on Spark.

The library grades every record of an extract against declarative quality
rules, standardises recoverable values while logging each correction, builds
enriched (Gold) tables and segment metrics, keeps a current table up to date
from a change feed (in batch or as a stream) and prepares repeatable test
extracts. Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own DataFrame API, so Catalyst plans and distributes the work.

Modules:

- ``functions``  column expressions shared by the operators
- ``operators``  the table operators (quality gate, enrichment, metrics, audit,
  profiling, change feed, source preparation, lapse model)
- ``sources``    declared schemas, readers and sinks
- ``plans``      the life-insurance preset, end-to-end jobs and query entry points
- ``streaming``  Structured Streaming versions of the change-feed jobs
"""

__version__ = "0.1.0"
