"""Prepare a text corpus for language model training: filter, deduplicate, score, tokenise and pack."""
