"""Readers and validators for raw inputs: corpus lines, stop files, stored
term-frequency and posting files, keyed value files and change feeds.

Every parser takes a DataFrame with a ``line`` column (plus any key columns,
which pass through) so that the same code serves text files, tables of
lines and streams of lines.  Each comes with a quarantine that returns
exactly the lines the parser rejects.
"""
