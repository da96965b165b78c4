"""Column-level building blocks: record decoding/encoding and result rendering."""
