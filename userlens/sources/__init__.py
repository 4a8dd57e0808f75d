"""Readers for the raw feeds and the account registry, by declared schema."""

from userlens.sources.tables import read_accounts, read_activity, read_profile_changes, table_path

__all__ = ["read_accounts", "read_activity", "read_profile_changes", "table_path"]
