"""Relational building blocks over node, edge and training-log DataFrames."""
