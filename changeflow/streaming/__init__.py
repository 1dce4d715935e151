"""Structured Streaming versions of the batch operators.

Log rows can be duplicated or arrive arbitrarily late, so a watermark would drop data. State is
kept in published tables instead, and each micro-batch runs the batch operators on only the keys
and the range of history that it affects.
"""
