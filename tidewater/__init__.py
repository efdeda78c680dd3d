"""tidewater: batch and streaming analytics jobs on Spark DataFrames.

The package turns raw retail lines, case reports, sensor readings, topic
records and binary message files into cleaned, aggregated tables.  Every job
is a plan of DataFrame operations that Catalyst optimises; Python runs only
where a payload format has no Spark built-in (proto3 decoding).

Sub-packages:

* ``sources``   -- files, warehouse tables and topics (read and write)
* ``functions`` -- column expressions: strict text parsing, JSON, proto3
* ``operators`` -- reusable relational building blocks (latest value per
  key, running totals in log order, bounded broadcast joins, top-k)
* ``streaming`` -- Structured Streaming queries and a bounded runner
* ``plans``     -- the end-to-end jobs, one function per job
"""

__version__ = "0.1.0"
