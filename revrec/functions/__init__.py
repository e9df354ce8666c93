"""Column-level helpers: hashing, vector maths and JSON request handling."""
