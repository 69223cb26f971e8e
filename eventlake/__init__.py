"""eventlake: an activity-event lakehouse built on Spark DataFrames.

Hourly archives of JSON events are validated line by line, landed as bronze,
cleaned into a silver table with one row per event id, and modelled into a
star schema (staging, actor / repository / event-type dimensions and an event
fact) that is kept current with keyed delete-then-insert upserts.  Data
quality checks run at every layer, and Structured Streaming versions of the
silver and gold refreshes replace an hourly scheduler.

Sub-packages:

* ``functions`` - column expressions (time parsing, name normalisation,
  categories, raw JSON checks).
* ``sources``   - readers and writers (archive listings and lines, bronze,
  partitioned Parquet tables).
* ``operators`` - DataFrame -> DataFrame steps (cleaning, models, upserts,
  quality tests, reports, approximate and graph analytics).
* ``plans``     - multi-step batch jobs (ingest, bronze to silver, gold runs).
* ``streaming`` - Structured Streaming jobs with checkpointed keyed upserts.
* ``jobs``      - ``(spark, root)`` entry points that read the named tables
  under ``root`` and run one job each.
"""

__version__ = "0.1.0"
