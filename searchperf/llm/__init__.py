"""Operators that turn a large text corpus into training data for language models.

All operators process texts of any length without truncation, return no rows for empty input, and are unaffected by
extra columns of any name. Each documents how it handles nulls, empty texts, ties and duplicate rows.
"""
