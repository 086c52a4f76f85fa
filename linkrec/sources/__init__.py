"""Typed reads of landed and stored tables, and the store of keyed tables."""

from linkrec.sources.read import read_table
from linkrec.sources.store import KeyedTable, Store

__all__ = ["KeyedTable", "Store", "read_table"]
