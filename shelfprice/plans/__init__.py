"""Job entry points that take ``(spark, data_dir)``, read the input tables and return a result.

Jobs that write tables also accept ``out_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""
