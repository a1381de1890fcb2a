"""Operators that prepare text for language-model training.

Each module holds one operator: a DataFrame in, a DataFrame out. Texts are always processed
whole; a null text counts as an empty one.
"""
