"""Preparing text and vectors for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies them
to the tables of a folder with production settings.
"""
