"""Training-data preparation at corpus scale: archives, tokens, fingerprints, duplicates, languages, packing and search."""
