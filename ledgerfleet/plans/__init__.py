"""Whole jobs over a data folder.

Each job takes a ``SparkSession`` and the folder that holds the input tables
(``loan_ledger``, ``trip_records``, ``vendor_registry``, ``payment_codes``,
``trip_feed``, each a Parquet table named ``<table>.parquet``) and returns a
DataFrame. Jobs that publish results also write them as tables under the
session's results folder (see ``ledgerfleet.plans.output``).
"""
