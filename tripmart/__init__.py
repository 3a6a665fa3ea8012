"""Trip analytics on Spark.

Lands raw monthly taxi and ride-hail trip files, cleans both feeds into one
silver trip table, aggregates it into gold tables and answers parameterised
demand, fare and provider reports.  Every step is a DataFrame function that
Catalyst plans, so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  - column expressions (hour, weekday, duration, speed, rounding)
* ``operators``  - DataFrame to DataFrame transforms: cleaning, gold marts,
  reports, extra analytics and data-quality checks
* ``sources``    - manifest, raw files, the lake layout and landing
* ``plans``      - write jobs (clean, build gold, full refresh, incremental merge)
  and the ready-made queries over a folder of raw files
* ``streaming``  - Structured Streaming versions of cleaning and hourly demand
"""

__version__ = "0.1.0"
