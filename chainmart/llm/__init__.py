"""Operators that prepare training text: scoring, filtering, deduplication,
mixing, chat formatting, tokenizing and web archives, each a Spark job over
whole tables of documents."""
