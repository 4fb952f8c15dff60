"""The jobs, each a function of (spark, folder) returning a DataFrame.

- silver: the model builders (label, token and party dimensions, bridges,
  the permit fact and the monthly summary), in faithful or clean mode.
- validation: typing checks and the quarantine of untypable raw rows.
- build: full and incremental silver builds over a warehouse, and the view.
- landing: landed-page scans, record encoding, run audits, ingest, archive.
- loading: the daily load, backfill, replay, merge and the streaming job.
- audits: lineage, quality and what-the-next-load-adds reports.
- analytics: reports over current permits.
- sqltext: DuckDB spellings of the cleaning rules for the reference queries
  the tests compare the jobs with.
"""
