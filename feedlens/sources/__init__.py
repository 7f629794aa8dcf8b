"""Readers and writers: feed tables, landed topics, CSV, JDBC key ranges, record logs, envelopes, producer."""
