"""Structured Streaming jobs: windowed hashtag rankings, circle ratios, counter maintenance,
live deliveries and live membership.

Every job takes a streaming DataFrame, keeps its progress in its own
checkpoint folder and writes its output so that a micro-batch replayed after a
restart is neither lost nor counted twice.
"""
