"""marketlens: customer and marketing analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (UTM parsing, keys, time helpers, BG/BB maths).
* ``sources``   - readers and writers: table loading, atomic publish, upserts, feed files,
  CSV staging and snapshot export.
* ``operators`` - DataFrame -> DataFrame building blocks per domain (marketing, touches,
  cohorts, bgbb, forecast, ingest, profiles, monitoring).
* ``plans``     - end-to-end jobs that read the shop's tables from a folder and return the
  result DataFrame, plus reference SQL that states what several of them compute.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
