"""Operators that prepare training corpora: language identification, near-duplicate
removal, secret scanning, tokenisation, packing, archives, vector search and
conversation threading.

Every operator takes and returns DataFrames.  Columns other than the ones an
operator names are ignored, so inputs may carry extra columns of any name.
"""
