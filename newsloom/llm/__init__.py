"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other columns unless
documented otherwise, so extra columns may have any name. Texts are always processed in full.
"""
