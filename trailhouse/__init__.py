"""PySpark ETL jobs, reports, alerts and models for clickstream events."""

from trailhouse.session import build_session, configure

__all__ = ["build_session", "configure"]
