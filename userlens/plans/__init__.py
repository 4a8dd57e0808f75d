"""Domain plans: DataFrame-to-DataFrame transformations for every report.

Each module also carries expected-result SQL (DuckDB dialect, over tables named
``accounts``, ``profile_changes`` and ``activity``) stating what a plan
returns; the test suite compares the Spark plans against it.
"""
