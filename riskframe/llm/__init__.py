"""Text operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the tables of a folder.  Document operators read an
id and a text column, ignore all other columns and return one row per input
row unless their docstring says otherwise.
"""
