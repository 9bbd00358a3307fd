"""Business reports over warehouse DataFrames, whether stored or derived from the archive."""
