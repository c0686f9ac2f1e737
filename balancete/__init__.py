"""balancete: Spark jobs for quarterly expense filings of health-plan operators.

The package turns raw ledger lines and ZIP archives of quarterly accounting
statements into a validated, registry-enriched star schema, and answers the
period reports and lookups built on it. Every job is a DataFrame plan:

* ``functions``  - Column builders (money parsing, tax-ID checks, periods, formatting).
* ``sources``    - readers and writers (table folders, ZIP archives, listing pages, CSV hand-offs).
* ``operators``  - DataFrame -> DataFrame steps (consolidation, validation, enrichment,
  star schema, reports, lookups, audits, archive manifests).
* ``plans``      - compositions of the steps and the runs that publish their tables.
* ``streaming``  - Structured Streaming versions of the incremental ingestion jobs.
* ``jobs``       - one function per named job, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
