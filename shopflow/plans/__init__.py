"""Jobs: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the source tables (one Parquet file per
table). Jobs that the platform persists write their result to a layered
store and return a scan of what they wrote.
"""
