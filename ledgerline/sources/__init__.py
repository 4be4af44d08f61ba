"""Readers and writers: landing tables, lookups, CSV exports, JSON reports, stores."""
