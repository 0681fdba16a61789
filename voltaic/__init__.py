"""voltaic: turn daily snapshots of nested charging-station documents into a
validated, change-tracked target table, and report on it - on Spark.

Packages:

* ``functions`` - Column -> Column helpers (speed tier, free flag, postcode district, distances);
* ``operators`` - DataFrame -> DataFrame steps (flatten, filters, dedup, merge, checks, history, geo, estimates);
* ``sources`` - readers and writers (tables, CSV export, archive, partitioned target);
* ``plans`` - jobs of ``(spark, data_dir)`` composing the steps;
* ``streaming`` - Structured Streaming jobs for arriving snapshots and landing rows.
"""

__version__ = "0.1.0"
