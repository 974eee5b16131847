"""Readers and writers: tables, atomic publish, upserts, feed files, CSV and snapshots."""
