"""userlens: analytics of accounts, profiles and user activity on Apache Spark.

The library turns two raw feeds -- a profile change feed (upserts and
deletes of whole user profiles) and a user activity event feed -- plus an
account registry into clean tables, current and historical profiles, and
behavioural reports.  Every job is a Spark DataFrame plan; see README.md.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
