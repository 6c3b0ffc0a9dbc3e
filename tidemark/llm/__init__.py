"""Operators that prepare a large text corpus for training language models:
filtering, deduplication, sketches, chat formatting, tokenisation, packing."""
