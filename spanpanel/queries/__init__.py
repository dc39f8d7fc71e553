"""Predefined jobs and reports that run on a folder of input tables.

Each query takes a SparkSession and the input folder, and returns a DataFrame. Queries that write
tables also accept an output folder, ``out``, which defaults to a new folder on shared storage. The
input folder must contain whichever of these tables the query reads, each as ``<name>.parquet``:

- ``raw_stints``: the base extract, one row per spreadsheet row;
- ``retyped_stints``: an additional extract with different inferred column types;
- ``stint_updates``: the data releases that followed the base extract;
- ``facility_list``: the facility list, possibly with duplicate codes;
- ``stint_workbooks`` and ``facility_workbooks``: the source xlsx files.

Most queries have a reference implementation in an adjacent ``.sql`` file; see ``definitions``.
"""
