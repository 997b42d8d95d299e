"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator treats null text as empty, processes text of any length
without truncation, gives duplicate rows the same result and returns no rows for empty input. Other
columns are passed through, and an output column overwrites an input column of the same name.
"""
