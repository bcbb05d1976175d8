"""Named queries and whole jobs over a folder of stored tables.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
