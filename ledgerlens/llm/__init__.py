"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to whole tables in a data folder.
"""

from ledgerlens.session import ship_code_by_value

ship_code_by_value()
