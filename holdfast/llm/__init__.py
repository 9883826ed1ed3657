"""Operators that turn a raw text corpus into training data for language models.

A document is a row with an integer id and a text. Every operator treats null text as an empty
string, handles texts of any length without truncation, and reads only the specified columns to avoid
name collisions with its internal columns. ``jobs`` applies each operator to the standard tables.
"""
