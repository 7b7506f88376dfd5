"""Typed Parquet tables with atomic commits."""

from daybook.warehouse.store import Change, ConcurrentChange, Warehouse
from daybook.warehouse.table import RUN_TIME, ConstraintViolation, Field, Table

__all__ = [
    "RUN_TIME",
    "Change",
    "ConcurrentChange",
    "ConstraintViolation",
    "Field",
    "Table",
    "Warehouse",
]
