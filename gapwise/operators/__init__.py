"""DataFrame operators: decoding, sessions, checks, merges and audits."""
