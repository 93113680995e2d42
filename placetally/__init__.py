"""placetally: daily counts reported by place, built on Spark.

The library turns geography sheets, population estimates and wide cumulative
feeds into a small star-schema warehouse of daily cases and deaths per county,
and serves a daily facts view over region, division, state and county.

Layers:

* ``functions``  column expressions (padding, name cleaning, date parsing)
* ``operators``  DataFrame-to-DataFrame building blocks (differencing, checks)
* ``sources``    readers and writers (landed lines, workbooks, CSV, tables)
* ``plans``      the geography, feed, staging, warehouse and facts jobs
* ``streaming``  the incremental loader for landed daily lines
* ``jobs``       one entry point per job, taking ``(spark, input_folder)``
"""

__version__ = "0.1.0"
