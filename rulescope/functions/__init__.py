"""Column expressions for text, dates, JSON and vectors. All of them run inside the JVM."""
