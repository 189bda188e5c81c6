"""skytrail: aircraft transponder analytics on Spark.

Raw SBS (BaseStation) message lines go in; validated, typed messages,
per-aircraft sessions, flat and nested fact tables, and trajectory
reports come out. Everything is expressed with DataFrame operators so that
Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
