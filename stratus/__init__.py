"""Station weather analytics on Spark.

Composable, lazy ``DataFrame -> DataFrame`` operators for hourly readings
from city stations in many time zones, and the analyses built from them.
Every operator is expressed with built-in Spark SQL expressions so Catalyst
can push filters into the scans, prune columns and keep the work inside
whole-stage code generation.
"""

__version__ = "0.1.0"
