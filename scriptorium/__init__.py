"""scriptorium: text, log and legal-case analytics as composable Spark DataFrame jobs.

Three job families share one set of column functions and operators:

- ``operators.ngrams`` and ``plans.ngram_job``: word n-gram indexes over a corpus;
- ``operators.logs`` and ``plans.log_job``: exact payload-size statistics over
  raw request logs;
- ``operators.cases``, ``operators.entities`` and ``operators.search`` with
  ``plans.case_job``: searchable records of XML legal cases enriched with the
  people, places and organizations they name.

``streaming`` holds the incremental forms of these jobs and ``catalog`` the
ready-made jobs over a folder of Parquet tables.
"""
