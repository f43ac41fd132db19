"""Source readers and table writers."""

from salesmart.sources.scan import Sources, SourceSchemaError, read_sources, source_scan
from salesmart.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SOURCE_SCHEMAS", "SourceSchemaError", "Sources", "read_sources", "source_scan"]
