"""Jobs: read the shop's tables from a folder, run operators, return results.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``users.parquet``, ``products.parquet``, ``user_events.parquet``,
``sent_offers.parquet`` and ``conversions.parquet``.  Jobs with side effects
(files, ledgers, streams) write under a fresh folder of the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
