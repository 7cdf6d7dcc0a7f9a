"""Traffic surges around scheduled live events, on Spark.

Sampled flow records are rolled up into five-minute rates per address,
addresses whose traffic rises sharply at a league kick-off are flagged, and
the traffic of listed addresses during each match is reported against its
pre-match baseline. See `flowsurge.jobs` for runnable entry points.
"""

__version__ = "0.1.0"
