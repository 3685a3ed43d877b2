"""millrace: manufacturing quality records on Apache Spark.

Ingests inspections, non-conformance reports (NCRs) and maintenance logs from
CSV drops and extracted PDF texts, cleans them with native column expressions,
loads each record once while keeping rejected rows and an audit trail as
queryable tables, and answers the quality questions (failed inspections,
overdue NCRs, top failure sources, evidence chains, ingestion health and
failure trends) as lazy DataFrames.

Layout:

* ``functions``  - column expressions (cleaning, parsing, field extraction)
* ``operators``  - DataFrame to DataFrame steps (validation, loaders, sinks)
* ``sources``    - file listings, registry, audit runs, CSV and PDF readers
* ``plans``      - the questions and the whole ingestion jobs
* ``streaming``  - continuous ingestion of a landing folder
* ``jobs``       - every job as ``fn(spark, data_dir)`` over a table folder
"""

__version__ = "0.1.0"
