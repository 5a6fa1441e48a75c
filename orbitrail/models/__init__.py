"""Models trained on the archive: orbits, expected speed, shadow, maneuvers, decay and anomalies.

Training runs as Spark aggregations or in Spark ML; only a few coefficients per model are collected to the driver.
"""
