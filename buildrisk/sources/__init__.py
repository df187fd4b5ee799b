"""Readers and writers: typed ERP tables, snapshots, JSON/CSV exports, merges."""
