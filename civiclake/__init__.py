"""civiclake: a Spark-native lakehouse for municipal building-permit open data.

Raw API pages are landed, archived as daily CSV, de-duplicated into an
append-only raw (bronze) table, modelled into an insert-only star schema
(label, token and party dimensions, two bridges and a permit fact) and served
through a monthly summary view.  Every step is a DataFrame-to-DataFrame
function so the same code runs as a batch job or inside a streaming
micro-batch.
"""

__version__ = "0.1.0"
