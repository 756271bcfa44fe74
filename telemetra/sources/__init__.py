"""Readers and writers: topic records, partitioned archives, reports and keyed tables."""
