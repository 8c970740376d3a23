"""Column-level rules. Every function takes and returns ``Column`` expressions, so the
rules run inside whole-stage code generation on the executors, never in Python."""
