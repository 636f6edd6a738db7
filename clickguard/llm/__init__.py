"""Operators for preparing language-model training text, one module per operator.

Every operator takes and returns DataFrames and keeps the input's other
columns unless its docstring says otherwise. ``queries`` applies them to a
folder of Parquet tables.
"""
