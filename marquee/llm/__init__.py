"""Text operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame with an id and a text, url, html or
vector column: quality rules, near and partial duplicates, personal data, page extraction, tokenizing,
packing and vector search. :mod:`marquee.llm.queries` applies them to a folder of tables.
"""
