"""Output sinks. Every sink is idempotent: writing the same increment twice is safe."""
