"""Column expressions. All of them are built-in functions and run in the JVM."""
