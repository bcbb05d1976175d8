"""Readers for the stored tables and broker logs, stream readers and sinks."""
