"""fleetcarbon: trip-emissions analytics on Spark.

Loads monthly taxi trip deliveries whose schemas drift, replays month
replacements, cleans trips with auditable rules, builds a per-trip CO2 fact
and reports when emissions are highest and lowest.  Every operator is a
``DataFrame -> DataFrame`` function; I/O sits in ``sources``; end-to-end
jobs sit in ``plans``; continuous versions sit in ``streaming``.
"""

__all__ = ["schema", "session"]
