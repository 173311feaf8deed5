"""Entry points over a folder of Parquet tables: one function of ``(spark, folder)`` per report.

Each reads the named tables below ``folder`` (``<folder>/<table>.parquet``) and returns the
report as a lazy DataFrame; jobs that write output put it in a fresh folder below the
session's checkpoint directory.
"""
