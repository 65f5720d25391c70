"""Writers for keyed tables, the document index, the quarantine and text."""

from shopstream.sinks.keyed_table import KeyedTable

__all__ = ["KeyedTable"]
