"""Prepare text corpora for language model training: filtering, deduplication, search, packing and output.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents otherwise, null
text is treated as empty, reports have one row per input row (including duplicate rows and null IDs), empty input
produces an empty result, and other columns are neither read nor modified, regardless of their names.
"""
