"""DataFrame -> DataFrame building blocks.

Each operator takes and returns DataFrames and is made of built-in
expressions, so the same code serves batch and (where Spark allows the
operation) streaming input.
"""
