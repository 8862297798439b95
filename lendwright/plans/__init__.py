"""Jobs that read inputs from paths, apply operators, and write or return the result.

Most take ``(spark, data_dir)``, where ``data_dir`` is a portfolio directory (see ``portfolio``).
Jobs that also write tables or exports take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
