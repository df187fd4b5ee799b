"""End-to-end jobs.  Every job has the signature ``job(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file (or folder) per ERP table,
named after the table (``pay_details.parquet`` and so on).
"""
