"""Column expressions. All of them are composed of Spark's built-in functions and run in the JVM."""
