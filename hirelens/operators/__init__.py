"""DataFrame-to-DataFrame operators over postings."""
