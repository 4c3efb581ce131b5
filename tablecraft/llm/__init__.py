"""Training-data operators: scoring, packing, de-duplication, archives, extraction, search and redaction."""
