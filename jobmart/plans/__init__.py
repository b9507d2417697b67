"""Predefined queries over a directory of input tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
