"""Operators that prepare text and web pages as training data for language models.

Each module holds one operator and works on any DataFrame with an id and a text
column; ``queries`` applies them to the ``documents``, ``pages`` and
``benchmark`` tables of a data folder.
"""
