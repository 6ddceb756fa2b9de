"""postpulse: trend analytics over streams and archives of short text posts, on Spark.

Posts arrive as tab-separated lines (time, user, text, age, gender) on a message topic, in rolled
log files or in a quoted archive export.  The library cleans and tokenizes them, counts words,
hashtags and word pairs over sliding time windows, keeps a per-window history and a latest snapshot
of those counts, and answers dashboard questions over them.  Every operator is a DataFrame to
DataFrame function, so the same code serves batch jobs and Structured Streaming.

Layout:

* ``sources``   - fixed-schema readers and writers (topic records, logs, archive, count files).
* ``functions`` - column expressions: decoding, text cleaning, token rules, window arithmetic.
* ``operators`` - the relational steps: parsing, tokenizing, windowed counts, top-k, trends, ...
* ``plans``     - ready-made jobs over a folder of tables, one function per report or job.
* ``streaming`` - the continuous jobs built from the same operators.
"""

__all__ = ["session"]
