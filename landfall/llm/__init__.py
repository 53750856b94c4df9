"""Operations that prepare text corpora for training language models.

Each module holds one operation with a general interface on DataFrames;
``queries`` applies them to whole tables. Nothing else in the library imports
this package.
"""
