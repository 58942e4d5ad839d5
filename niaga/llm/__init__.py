"""Preparation of text for language models: cleaning, de-duplication, search, mixing and encoding.

Nothing else in the package imports this one, so it can be left out of an installation.
"""
