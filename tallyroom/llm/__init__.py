"""Operations on text corpora: cleaning, deduplication, scanning, encoding and search."""
