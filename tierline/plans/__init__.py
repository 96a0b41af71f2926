"""The layered jobs: bronze ingest, silver cleaning and enrichment, gold marts,
reports, load-quality checks, the full refresh and silver rollback."""
