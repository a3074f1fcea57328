"""basinlens: upstream oil and gas production analytics as Spark DataFrame jobs.

Modules:
    config, schemas      constants and declared raw-table schemas
    functions            shared column expressions (parsing, classes, geocoding, rates)
    sources              reading, staging, publishing and exporting tables
    operators            DataFrame -> DataFrame jobs (cleaning, dimensions, screening, ...)
    plans                whole jobs over a folder of raw tables, in dependency order
    streaming            incremental ingestion, merges and streamed aggregates
"""

__version__ = "0.1.0"
