"""Retail ledgers, order processing and a sales warehouse on PySpark."""

from tillhouse.session import build_session
from tillhouse.sources.store import Store

__all__ = ["Store", "build_session"]
