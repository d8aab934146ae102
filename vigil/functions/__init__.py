"""Column expressions: status normalization, titles, tags, bodies, display
text and time-scoped dashboard links.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
