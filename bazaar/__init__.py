"""Marketplace analytics on Spark.

Reports, listings, batch change jobs and streams for an event-services
marketplace (clients, vendors, tiered services, bookings, payments, reviews
and chat), written as DataFrame plans over whole tables.
"""

from bazaar.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
