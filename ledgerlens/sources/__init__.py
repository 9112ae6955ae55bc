"""Readers and writers: the transaction log, CSV exports, the topic and staging."""
