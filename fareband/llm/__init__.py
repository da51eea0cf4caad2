"""Operators that prepare documents as training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them to whole tables.
"""
