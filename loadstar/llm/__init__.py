"""Operators for preparing training text: filtering, de-duplication, mixing,
tokenising and searching documents at cluster scale.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies each to the tables of a data folder.
"""
