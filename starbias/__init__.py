"""starbias: Spark jobs that measure and correct bias in product-review star ratings.

The package is organised the way a Spark data team would maintain it:

* ``sources``   – reading delivered review records (Parquet tables, gzip TSV files) and
                  writing reports.
* ``functions`` – column expressions: parsing dirty text, calendar parts, length buckets,
                  right-closed bins, rating statistics, the helpfulness weight.
* ``operators`` – lazy DataFrame -> DataFrame transformations: curation, rating profiles,
                  marketplace comparison, herding, bias correction, audits.
* ``plans``     – named queries over the delivered tables and the end-to-end batch jobs
                  (ingest, reports, correction run).
* ``streaming`` – Structured Streaming ingestion and continuously maintained aggregates.

Every operator returns a DataFrame and leaves execution to Catalyst; nothing collects
review rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
