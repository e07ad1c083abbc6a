"""proofbox: order, stock, payment, labour and marketing analytics for a made-to-order bakery,
written as Spark DataFrame and Structured Streaming jobs.

Layout:

* ``sources``   - table schemas, readers and writers (Parquet, CSV export and import).
* ``functions`` - shared column rules (quantities, money rounding, stock state, devices, UTC days).
* ``operators`` - pure DataFrame-to-DataFrame jobs, one module per business area.
* ``plans``     - runnable jobs that take ``(spark, data_dir)``, load the tables and call operators,
                  including the jobs that write new snapshots.
* ``streaming`` - Structured Streaming forms of the event-driven rules.
"""

__version__ = "0.1.0"
