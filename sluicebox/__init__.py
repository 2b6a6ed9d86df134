"""Data-quality jobs on Spark: conform, validate, quarantine, deduplicate, publish and compare."""

from sluicebox.operators.rules import Rule, RuleSet
from sluicebox.session import build_session
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.rules import TripLimits

__all__ = ["Rule", "RuleSet", "TripLimits", "Warehouse", "build_session"]
