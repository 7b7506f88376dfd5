"""Text corpus preparation for language model training. Nothing else in daybook depends on this package.

Annotation operators preserve all input rows and columns, except that an output column overwrites an input
column of the same name. No other column names are reserved. Null text is treated as an empty string.
"""
