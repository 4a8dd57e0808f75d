"""Generic DataFrame operators that Spark does not ship as one call.

Every operator is built from DataFrame aggregations, joins and windows,
and is written so that one hot key (a load-test account may own a third
of all rows) is split across tasks instead of landing in one.
"""
