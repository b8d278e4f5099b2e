"""Whole jobs over a folder of the shop's Parquet tables.

Every job function takes ``(spark, data_dir)`` and returns its main result as a
DataFrame. Jobs with side results (counts reported to the log, tables or files
delivered) write them to a fresh folder under the shared checkpoint folder and
log where they went.
"""
