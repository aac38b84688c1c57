"""End-to-end jobs: one function per query.

Every job takes the session and the folder holding the landed tables, plus
keyword parameters with documented defaults, and returns a lazy DataFrame.
"""
