"""Jobs: operators wired to the lake's tables, each a function of (spark, folder).

``folder`` holds the landed tables as ``<name>.parquet``. Each job returns a
DataFrame; stateful jobs keep their state under ``spark.checkpoint.dir``.
"""
