"""Operators that prepare text for training language models: quality and
language filters, de-duplication, decontamination, scans and tokenisation."""
