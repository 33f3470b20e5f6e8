"""Column -> Column expressions. All are built-in Spark expressions, so they stay in
the JVM and inside whole-stage code generation."""
