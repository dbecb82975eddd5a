"""Storage layer: output sinks, incrementally updated tables and shared scratch space."""
