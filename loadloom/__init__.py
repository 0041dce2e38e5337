"""Loadloom: cleaning, analysis and forecasting of metered charging-station load on Spark."""

from loadloom.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
