"""Readers and writers: tracker exports, the activity-log CSV, snapshots and stored tables."""
