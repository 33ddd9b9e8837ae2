"""Preparation of training text: scans, classifiers, de-duplication, mixing and sharding of a document table.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder with production parameters.
"""
