"""Reporting, validation and intake jobs for non-profit records, on PySpark."""

from almoner.session import build_session
from almoner.sources.outputs import read_published
from almoner.sources.tables import Tables, read_tables
from almoner.sql_metrics import register_sql

__all__ = ["Tables", "build_session", "read_published", "read_tables", "register_sql"]
