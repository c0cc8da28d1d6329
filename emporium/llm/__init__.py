"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame;
:mod:`emporium.llm.queries` applies them to the corpus tables. Nothing outside
this package imports it.
"""
