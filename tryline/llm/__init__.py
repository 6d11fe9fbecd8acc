"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface. ``queries``
applies them, with production parameters, to the tables of a folder.
"""
