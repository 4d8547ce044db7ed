"""Batch jobs, one package per domain.

A job is a function ``(spark, data_dir, *, options) -> DataFrame``. Its defaults match the analysis
it was originally written for. Jobs that write reports or tables take ``out_dir``. Each package's
``sql`` folder contains reference queries for what its jobs return with default options.
"""
