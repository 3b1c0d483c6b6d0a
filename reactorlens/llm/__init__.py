"""Preparing a text corpus for language-model training: language identification, toxicity
and quality scoring, personal-data removal, near-duplicate removal, source mixing, chat
formatting, packing into fixed-length sequences, and vector search."""
