"""Price, fee and delivery-time intelligence across delivery platforms, on Apache Spark."""

from offerlens.market import Market
from offerlens.session import build_session
from offerlens.sources.tables import Tables

__all__ = ["Market", "Tables", "build_session"]
