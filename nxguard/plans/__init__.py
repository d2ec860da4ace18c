"""End-to-end jobs over a data folder.

Each public function takes ``(spark, data_dir)``, reads the input tables of
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame. Jobs
that store tables write them under the shared folder (see
:mod:`nxguard.sources.store`) and return the stored rows.
"""
