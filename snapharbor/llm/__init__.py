"""Jobs that prepare text for training language models: filtering, near-duplicate removal,
pseudonyms, tokenizing, packing, scoring, search and sharding. Nothing outside this package
depends on it."""
