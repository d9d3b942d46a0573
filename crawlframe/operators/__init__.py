"""DataFrame -> DataFrame operators over capture tables.

They compose with ``df.transform`` and never collect data to the driver.
Selection runs before payload retrieval, so thinning and limits always
shrink the set of rows whose payloads are read.
"""
