"""postlens: PySpark analytics for question-and-answer site post archives.

The library turns a site's XML dump of posts into a typed Parquet table and
answers questions about it: how many questions and answers there are, how long
a question waits for its accepted answer, how activity evolves week by week,
which tags are popular and how they relate, how the archive changes across
later snapshot exports, and more.

Every analysis is a plain ``DataFrame -> DataFrame`` function, so it composes
with any other Spark code and runs wherever Spark runs. Subpackages:

``functions``   column expressions: lenient number and time parsing, tag lists,
                epoch seconds, time-zone shifts, XML escaping.
``sources``     readers and writers: post tables, the XML dump (cut into row
                records in parallel), XML export, partitioned Parquet.
``operators``   the analyses, grouped by theme.
``plans``       multi-step jobs: ingest, subset extraction, the full report.
``streaming``   Structured Streaming versions of the live analyses.
``jobs``        each analysis bound to a data folder: ``fn(spark, data_dir)``.
"""

__version__ = "0.1.0"
