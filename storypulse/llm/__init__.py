"""Text corpus preparation for language model training: filtering, scanning, deduplication and tokenized output."""
