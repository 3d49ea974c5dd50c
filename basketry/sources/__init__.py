"""Sources and sinks: typed tables, catalog tables, datasets and the topic."""

from basketry.sources.tables import Sources, read_source

__all__ = ["Sources", "read_source"]
