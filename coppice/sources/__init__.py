"""I/O utilities for reading inputs, publishing outputs and persisting intermediate results on shared storage."""
