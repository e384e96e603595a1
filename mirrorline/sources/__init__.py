"""Reading extracts and target tables with declared schemas; landing and writing runs."""

from mirrorline.sources.tables import Tables, read_declared

__all__ = ["Tables", "read_declared"]
