"""Spark-native processing for smart-building sensor telemetry.

Raw JSON-line landing files and typed event feeds are validated, deduplicated
and published as a Silver table; Gold tables summarise rooms, hours and device
health; a device catalog is built from the nested building registry.  Every
operator is a DataFrame transformation made of Spark's own expressions.
"""

