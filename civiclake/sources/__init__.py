"""Sources and sinks: input tables, landed API pages, the CSV day archive,
the raw table and the warehouse's stored tables."""
