"""Operators for preparing large text corpora: filtering, de-duplication, search and mixing.

Each module holds one operator with its own general interface; `jobs` applies
them to stored tables.
"""
