"""Source tables: declared schemas, checked reads and staging snapshots."""

from marquee.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from marquee.sources.reader import SchemaMismatch, load_sources, read_source

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "SchemaMismatch", "load_sources", "read_source"]
