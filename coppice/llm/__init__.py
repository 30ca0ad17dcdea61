"""Prepare a text corpus for language-model training: extract, identify, score, deduplicate, mix and shard.

Unless documented otherwise, operators take a DataFrame and return all of its rows with extra columns. An added
column replaces an input column of the same name; all others pass through. Null text is treated as empty, long texts
are never truncated, duplicate rows get identical results, and empty input produces an empty result with the usual
schema.
"""
