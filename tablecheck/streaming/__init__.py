"""Structured Streaming monitors that process files as they arrive.

The monitors do not use watermarks: validation needs to detect late rows, so they must not be
dropped. Results do not depend on arrival order or micro-batch boundaries.
"""
