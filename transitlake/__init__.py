"""transitlake: a Spark-native engine for GTFS-realtime transit feeds.

The package turns landed protobuf snapshots (trip updates, service alerts and
vehicle positions) into five linked tables, validates and publishes each load
cycle, archives the raw bytes for replay, expires old history, and answers
operational questions (delays, headways, vehicle movement, alert coverage)
over the loaded history.  Everything runs as DataFrame jobs; the only Python
that runs on executors is the protobuf decoder and a few small text helpers.
"""

__version__ = "0.1.0"
