"""Hearthcast: home energy use, upgrade savings and payback under a changing climate, on Spark."""

__version__ = "0.1.0"
