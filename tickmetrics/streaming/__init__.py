"""Structured Streaming jobs for the metric tables, and a batch model of their
micro-batch semantics used to audit a run."""
