"""Operators for preparing language-model training data at scale.

Each module holds one operator and the job that applies it to a folder of
input tables.  Nothing else in the library imports this subpackage.
"""
