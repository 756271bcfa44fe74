"""Column-level building blocks: the payload codec, time conversions and labels."""
