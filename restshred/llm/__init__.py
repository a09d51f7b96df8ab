"""Operators for preparing language-model training data: filtering, de-duplication, tokens, packing, sharding.

Every operator takes and returns DataFrames. ``queries`` applies each one to its table
with production parameters.
"""
