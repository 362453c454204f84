"""hotelpulse: running city and day statistics over hotel-weather observations.

Observations are flat rows (a hotel with one day's weather) delivered day by day
into a landing directory. The package replays a day-partitioned archive into that
directory and keeps city and day results current with Spark, in batch or with
Structured Streaming. Every transform is a DataFrame to DataFrame function built
from Spark's own operators, so the same code runs on a laptop and on a cluster.

Where to start:

- ``hotelpulse.plans.batch``: one job per batch result over a folder of tables.
- ``hotelpulse.plans.streams``: streaming results over a landing directory.
- ``hotelpulse.plans.flows``: replay and streams together; the standing queries.
- ``hotelpulse.operators`` / ``hotelpulse.streaming.aggregates``: the transforms.
- ``python -m hotelpulse``: the command line (replay, batch, stream).
"""

__version__ = "0.1.0"
