"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, tokenising, scoring, licence scans, page extraction and vector search."""
