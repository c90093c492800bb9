"""ledgerloom: Spark jobs that turn raw shop extracts into checked, analysis-ready tables.

Subpackages:

* ``functions``  - column-level helpers (text cleaning, rules, parsing).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (dedupe, impute,
  validate, score, slowly changing dimensions, warehouse loads).
* ``sources``    - reading tables, landed files, API pages and documents;
  incremental windows and high-water marks; sinks.
* ``plans``      - the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming``  - Structured Streaming forms of the recurring loads.
"""

__version__ = "0.1.0"
