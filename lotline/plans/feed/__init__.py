"""Pre-load feed processing: cleaning, validation, auditing and title matching."""
