"""Distribution analytics on Spark: trips, deliveries, redeliveries, fleet, volume and freight."""

from haulbook.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
