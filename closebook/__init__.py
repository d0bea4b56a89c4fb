"""General-ledger ingestion, validation and profit-and-loss reporting on PySpark."""

from closebook.books import Books
from closebook.sources.warehouse import Warehouse

__all__ = ["Books", "Warehouse"]
