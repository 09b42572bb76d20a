"""Column expressions for the text format. All are built-in and run inside the JVM."""
