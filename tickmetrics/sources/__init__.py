"""Readers for landed tables and topics, and the sinks that write results."""
