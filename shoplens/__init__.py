"""shoplens: clickstream analytics and recommendations for an online shop, on Spark.

The library turns a shop's visitor event log, its item property history and its
category forest into funnels, activity distributions, calendar trends, category
roll-ups, recency-weighted property joins and ALS recommendations, and moves raw
event lines through checkpointed Structured Streaming jobs.

Sub-packages:

* ``functions`` - column expressions shared by the operators (event kinds,
  UTC calendar fields, strict integer parsing, event-line decoding).
* ``sources`` - readers and writers (Parquet tables, headered CSV files, views).
* ``operators`` - DataFrame-to-DataFrame building blocks, lazy and composable.
* ``plans`` - whole jobs over a folder of input tables, as a team would schedule them.
* ``streaming`` - topic transport, feed decoding and restart-safe stream jobs.
"""

__version__ = "0.1.0"
