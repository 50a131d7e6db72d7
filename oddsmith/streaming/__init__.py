"""Structured Streaming jobs that incrementally update tables as results, odds and forecasts arrive.

Late rows are never dropped, and jobs resume from the checkpoint in ``out_dir`` without losing or double-counting
rows. Each returns once the available input is processed, or keeps running if ``every`` sets a trigger interval.
"""
