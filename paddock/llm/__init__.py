"""Text operators that prepare corpora for training language models."""
