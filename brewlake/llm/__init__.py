"""Operators that prepare text corpora for language-model training: secret
scans, quality rules, source mixing, URL filters, language identification,
language-model scoring, benchmark decontamination, near-duplicate and
repeated-passage removal, and template line removal."""
