"""Operators that prepare text for training language models.

Token counts, exact byte-pair encoding and decoding, near-duplicate documents,
repeated passages and lines, benchmark decontamination, quality scoring and
rules, surrogates for personal data, WARC archives, SentencePiece encoding, spelling
variants and collocations.  Each operator takes and returns DataFrames or columns;
``jobs`` applies them to the stored tables.
"""
