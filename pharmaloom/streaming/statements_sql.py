"""DuckDB reference query for the final result of :mod:`pharmaloom.streaming.statements`."""

from pharmaloom.catalogue import definitions_sql as sql

STREAM_PRODUCT_TABLE = sql.PRODUCT_TABLE
