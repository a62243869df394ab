"""Persistent indexes: documents, postings, vectors, vector cells and quantized vector codes."""
