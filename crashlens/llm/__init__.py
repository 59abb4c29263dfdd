"""Operators that prepare large text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame. Text is read whole; what has to be
kept between steps is written below the session's shared checkpoint folder.
"""
