"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
own general interface, and below it the report that applies the operator to a
table of documents or conversations.
"""
