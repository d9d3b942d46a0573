"""Jobs over a folder of input tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` holds the
raw tables (see :mod:`crawlframe.sources.tables`).  Jobs build their captures
from the raw index lines, run the operators of :mod:`crawlframe.operators`
and return a lazy DataFrame; jobs whose purpose is to write tables write them
under the session's checkpoint folder and return what they wrote, read back.
"""
