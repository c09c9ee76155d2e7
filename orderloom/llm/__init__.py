"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns, so extra columns have no effect.
Unless documented otherwise, an operator returns one row per input row, treats null text as empty
and returns an empty result for empty input. Nothing outside this package imports it.
"""
