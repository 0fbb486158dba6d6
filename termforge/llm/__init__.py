"""Operators that prepare web text as training data for language models.

Each module holds one operator: quality rules, near-duplicate search,
benchmark decontamination, a quality and a toxicity classifier, main-text
extraction from HTML, URL filtering, two tokenisation jobs and chat
formatting. ``queries`` applies each of them to a folder of tables.
"""
