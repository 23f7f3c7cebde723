"""Reading the raw tables and writing results."""

from marquee.sources.tables import read_table

__all__ = ["read_table"]
