"""Operators that prepare text, chat, web-archive and vector data for model training."""
