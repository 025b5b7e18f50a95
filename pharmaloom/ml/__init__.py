"""Data splitting, encoding, and classifier training and evaluation on count-weighted examples."""
