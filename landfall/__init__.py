"""Landfall: a Spark data lake that matches arriving travellers with outbreak news."""

__version__ = "0.1.0"
