"""Operators that prepare text corpora for training language models.

Each operator reads only the columns listed in its docstring, usually ``doc_id`` and ``text``, and
ignores all others regardless of name. Null text is treated as empty. Nothing else in rowtide
imports this subpackage.
"""
