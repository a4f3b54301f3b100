"""End-to-end jobs. Each validates its input, runs its steps and writes its output atomically."""
