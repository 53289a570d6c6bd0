"""Reading warehouse tables and writing result tables."""

from returnlens.sources.tables import Tables
from returnlens.sources.store import output_path, write_table, materialize

__all__ = ["Tables", "output_path", "write_table", "materialize"]
