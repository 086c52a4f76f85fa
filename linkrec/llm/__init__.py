"""Operators that prepare text corpora for training language models.

Documents are rows of ``doc_id`` and ``text``; other columns pass through the
filtering operators untouched.  Nothing outside this subpackage imports it.
"""
