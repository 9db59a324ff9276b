"""Column expressions. They run inside the JVM and give null, never an error, on bad input."""
