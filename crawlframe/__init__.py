"""crawlframe: web-archive capture indexes as Spark DataFrames.

The package loads capture index lines from two kinds of archive index
(space-separated replay-archive lines and JSON crawl-index lines), selects
captures by URL scope, time, crawl, status and content type, thins them, and
only then attaches stored payloads (replay bodies or WARC records) so that
headers and bodies can be analysed with ordinary DataFrame operations.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``df.transform``.  Query-level jobs that read a folder of tables live in
:mod:`crawlframe.plans`.
"""

__version__ = "0.1.0"
