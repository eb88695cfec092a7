"""Operators for training-data corpora: documents in, decisions about documents out."""
