"""Ingest, audit and report on e-commerce event logs with Spark."""

from shoplake.session import prepare_session

__all__ = ["prepare_session"]
