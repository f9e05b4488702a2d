"""A layered, multi-tenant data warehouse with metadata management jobs, built on PySpark."""

from tierhouse.runtime import build_session
from tierhouse.sources.model import Join, Model
from tierhouse.sources.warehouse import Warehouse

__all__ = ["Join", "Model", "Warehouse", "build_session"]
