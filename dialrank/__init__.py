"""Rank sales reps with Spark and check whether calls are allocated to the best-converting reps."""

from dialrank.config import Period
from dialrank.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse"]
