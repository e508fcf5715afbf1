"""Jobs for the four list views.

Each accepts the filters, `search`, `order_by` and `limit` of its operator in
`almoner.operators.browse`. These are merged over the default filters; pass None to clear one.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import browse
from almoner.sources.tables import DataDir, read_tables


def browse_volunteers(
    spark: SparkSession, data_dir: DataDir, **options: Any
) -> DataFrame:
    """Filter, search and sort volunteers by name, skills and availability."""
    defaults = {"name": "EL", "skills": "aid", "availability": "week"}
    return browse.browse_volunteers(
        read_tables(spark, data_dir), **(defaults | options)
    )


def browse_donations(
    spark: SparkSession, data_dir: DataDir, **options: Any
) -> DataFrame:
    """Filter, search and sort donations by donor, project, payment method and status."""
    defaults = {
        "donor": "an",
        "project": "CARE",
        "payment_method": "Card",
        "status": "RECEIVED",
    }
    return browse.browse_donations(read_tables(spark, data_dir), **(defaults | options))


def browse_expenses(
    spark: SparkSession, data_dir: DataDir, **options: Any
) -> DataFrame:
    """Filter, search and sort expenses by category, project and date, with their approver."""
    defaults = {
        "category": "Supplies",
        "project": "ER",
        "date_from": dt.date(2022, 7, 1),
        "date_to": dt.date(2024, 6, 30),
    }
    return browse.browse_expenses(read_tables(spark, data_dir), **(defaults | options))


def browse_participations(
    spark: SparkSession, data_dir: DataDir, **options: Any
) -> DataFrame:
    """Filter, search and sort participations by event, volunteer and status."""
    defaults = {"event": "day", "volunteer": "Mar", "status": "PRESENT"}
    return browse.browse_participations(
        read_tables(spark, data_dir), **(defaults | options)
    )
