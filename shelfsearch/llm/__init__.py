"""Operators that prepare text corpora, vectors, web pages and chats for training language models.

Nothing else in the library imports this package.
"""
