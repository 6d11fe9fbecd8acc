"""tryline: a PySpark library that turns landed rugby union match, team and
player records into a cleaned season extract, a team-match star schema and a
set of data-quality reports.

The work is split into:

* ``functions`` - Column expressions (keys, calendar parts, scoring rules).
* ``sources``   - readers for the landed tables and writers for published ones.
* ``operators`` - DataFrame -> DataFrame building blocks (scoping, dedup,
  scoring, dimensions, checks, reports).
* ``plans``     - end-to-end jobs that read a folder of tables and compose
  operators; each takes ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
